WITH refresh_plan (first_day, last_day, as_of, use_original_client) AS (
    VALUES (DATE '2022-06-15', DATE '2022-07-15', DATE '2022-06-15', false)
)
SELECT
    row_date,
    lob,
    count(*) AS fact_rows,
    sum(COLUMNS(['offered', 'handled', 'abandoned']))::BIGINT,
    (sum(offered) FILTER (row_date BETWEEN DATE '2022-06-15' AND DATE '2022-07-15'))::BIGINT
        AS summary_offered
FROM (${refreshed_fact})
GROUP BY row_date, lob
