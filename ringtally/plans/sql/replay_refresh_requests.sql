WITH refresh_plan AS (
    SELECT
        day::DATE AS first_day, day::DATE AS last_day, start_date AS as_of,
        use_original_client = 1 AS use_original_client, request_id
    FROM (
        SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
        FROM refresh_requests
    )
    QUALIFY request_id = max(request_id) OVER (PARTITION BY day)
)
SELECT
    row_date,
    ent_client,
    request_id,
    count(*) AS fact_rows,
    sum(COLUMNS(['offered', 'talktime']))::BIGINT
FROM (${refreshed_fact})
LEFT JOIN refresh_plan ON row_date = first_day
GROUP BY ALL
