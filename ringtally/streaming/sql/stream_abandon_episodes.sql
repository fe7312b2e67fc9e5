WITH losses AS (
    SELECT
        vq_name, interval_start, abandoned, max_abandoned_time,
        lag(interval_start) OVER (PARTITION BY vq_name ORDER BY interval_start) AS previous_start
    FROM queue_interval
    WHERE vq_name IS NOT NULL AND interval_start IS NOT NULL AND abandoned > 0
),
labelled AS (
    SELECT
        *,
        max(if(interval_start < previous_start + INTERVAL 90 MINUTE, NULL, interval_start))
            OVER (PARTITION BY vq_name ORDER BY interval_start) AS first_start
    FROM losses
)
SELECT
    vq_name,
    first_start,
    max(interval_start) AS last_start,
    count(*) AS interval_rows,
    sum(abandoned)::BIGINT AS abandoned,
    max(max_abandoned_time) AS longest_wait
FROM labelled
GROUP BY vq_name, first_start
