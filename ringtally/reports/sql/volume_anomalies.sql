WITH series AS (
    SELECT
        *,
        list(entered::DOUBLE) OVER (
            PARTITION BY vq_name, age % 7 ORDER BY age ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
        ) AS history
    FROM (${daily_queue_series})
),
judged AS (SELECT *, list_median(history) AS expected FROM series WHERE age >= 56)
SELECT
    vq_name, row_date, entered, expected,
    list_median([abs(calls - expected) FOR calls IN history]) AS spread,
    if(entered > expected, 'surge', 'drop') AS direction
FROM judged
WHERE abs(entered - expected) > greatest(20, 5 * spread)
