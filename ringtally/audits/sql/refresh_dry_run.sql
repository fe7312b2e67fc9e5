WITH stored AS (
    SELECT
        row_date, lower(vq_name) AS queue,
        count(*) AS old_rows, sum(offered) AS old_offered, sum(handled) AS old_handled
    FROM stored_fact
    WHERE row_date BETWEEN DATE '2020-01-01' AND DATE '2022-07-04'
    GROUP BY ALL
),
rebuilt AS (
    SELECT
        row_date, lower(vq_name) AS queue,
        count(*) AS new_rows, sum(offered) AS new_offered, sum(handled) AS new_handled
    FROM (${build_daily_fact})
    GROUP BY ALL
),
paired AS (
    SELECT row_date, queue, coalesce(COLUMNS('^(old|new)_'), 0)::BIGINT
    FROM stored
    FULL JOIN rebuilt USING (row_date, queue)
)
SELECT
    row_date,
    queue,
    CASE
        WHEN old_rows = 0 THEN 'added'
        WHEN new_rows = 0 THEN 'removed'
        WHEN (old_rows, old_offered, old_handled) = (new_rows, new_offered, new_handled) THEN 'same'
        ELSE 'changed'
    END AS status,
    old_rows, new_rows, old_offered, new_offered, old_handled, new_handled
FROM paired
