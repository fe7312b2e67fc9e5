WITH judged AS (${judged_intervals}),
statuses AS (
    SELECT
        day::DATE AS row_date,
        count(verdict) AS source_rows,
        count(*) FILTER (verdict <> 'ok') AS quarantined_rows,
        CASE
            WHEN source_rows = 0 THEN 'no_source'
            WHEN quarantined_rows * 20 > source_rows THEN 'held'
            ELSE 'published'
        END AS status
    FROM generate_series(DATE '2020-01-01', DATE '2022-07-04', INTERVAL 1 DAY) AS calendar (day)
    LEFT JOIN judged ON judged.row_date = day
    GROUP BY day
),
refresh_plan (first_day, last_day, as_of, use_original_client) AS (
    SELECT row_date, row_date, DATE '2020-01-01', false FROM statuses WHERE status = 'published'
),
loaded AS (
    WITH queue_interval AS (SELECT * EXCLUDE (verdict) FROM judged WHERE verdict = 'ok')
    FROM (${refreshed_fact})
)
SELECT
    row_date, status, source_rows, quarantined_rows,
    count(metrictype) AS fact_rows,
    coalesce(sum(offered), 0)::BIGINT AS offered,
    coalesce(sum(handled), 0)::BIGINT AS handled
FROM statuses
LEFT JOIN loaded USING (row_date)
GROUP BY row_date, status, source_rows, quarantined_rows
