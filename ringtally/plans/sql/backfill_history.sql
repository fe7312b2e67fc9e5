WITH refresh_plan (first_day, last_day, as_of, use_original_client) AS (
    VALUES (DATE '2019-10-01', DATE '2022-09-30', DATE '2019-10-01', false)
)
SELECT
    date_trunc('month', row_date)::DATE AS month,
    lob,
    count(*) AS fact_rows,
    sum(COLUMNS(['offered', 'handled', 'abandoned', 'talktime']))::BIGINT
FROM (${planned_fact})
GROUP BY ALL
