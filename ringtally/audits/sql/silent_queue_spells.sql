WITH reports AS (
    SELECT DISTINCT vq_name, row_date FROM queue_interval
    WHERE vq_name IS NOT NULL AND row_date IS NOT NULL
),
latest AS (SELECT max(row_date) FROM queue_interval),
silent_days AS (
    SELECT
        vq_name, unnest(generate_series(min(row_date), (FROM latest), INTERVAL 1 DAY))::DATE AS day
    FROM reports
    GROUP BY vq_name
    EXCEPT
    FROM reports
)
SELECT
    vq_name,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*)::INTEGER AS days,
    max(day) = (FROM latest) AS ongoing
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY vq_name ORDER BY day))::INTEGER AS spell
    FROM silent_days
)
GROUP BY vq_name, spell
HAVING count(*) >= 7
