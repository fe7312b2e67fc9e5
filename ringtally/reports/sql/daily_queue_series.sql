-- Each queue's calls on every day from its first to its last.
WITH days AS (
    SELECT vq_name, row_date, sum(entered) AS calls
    FROM queue_interval
    WHERE vq_name IS NOT NULL AND row_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        vq_name,
        unnest(generate_series(min(row_date), max(row_date), INTERVAL 1 DAY))::DATE AS row_date,
        min(row_date) AS first_day
    FROM days
    GROUP BY vq_name
)
SELECT vq_name, row_date, coalesce(calls, 0)::BIGINT AS entered, row_date - first_day AS age
FROM calendar
LEFT JOIN days USING (vq_name, row_date)
