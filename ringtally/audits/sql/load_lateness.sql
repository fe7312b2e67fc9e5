WITH delays AS (
    SELECT
        row_date,
        (loaded_at::DATE - row_date)::INTEGER AS delay,
        count(*) OVER (PARTITION BY row_date ORDER BY loaded_at::DATE) AS not_later,
        count(*) OVER (PARTITION BY row_date) AS day_rows
    FROM queue_interval
    WHERE row_date IS NOT NULL
)
SELECT
    row_date,
    count(*) AS interval_rows,
    count(*) FILTER (delay > 1) AS late_rows,
    min(delay) FILTER (not_later >= 0.95 * day_rows) AS p95_delay,
    min(delay) FILTER (not_later >= 0.99 * day_rows) AS p99_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY row_date
