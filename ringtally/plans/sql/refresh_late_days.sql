WITH refresh_plan (first_day, last_day, as_of, use_original_client) AS (
    SELECT DISTINCT row_date, row_date, row_date, false
    FROM queue_interval
    WHERE loaded_at > TIMESTAMP '2022-07-01 00:00:00' AND row_date IS NOT NULL
)
SELECT
    row_date,
    lob,
    first_day IS NOT NULL AS refreshed,
    count(*) AS fact_rows,
    sum(COLUMNS(['offered', 'handled']))::BIGINT
FROM (${refreshed_fact})
LEFT JOIN refresh_plan ON row_date = first_day
GROUP BY ALL
