WITH starts AS (
    SELECT vq_name, interval_start::DATE AS day, interval_start, coalesce(sum(entered), 0) AS calls
    FROM queue_interval
    WHERE vq_name IS NOT NULL AND interval_start IS NOT NULL
    GROUP BY ALL
),
hours AS (
    SELECT
        vq_name,
        day,
        candidate.interval_start AS busy_start,
        (sum(other.calls) FILTER (
            other.interval_start >= candidate.interval_start
            AND other.interval_start < candidate.interval_start + INTERVAL 60 MINUTE
        ))::BIGINT AS busy_calls,
        sum(other.calls)::BIGINT AS day_calls
    FROM starts AS candidate
    JOIN starts AS other USING (vq_name, day)
    GROUP BY ALL
)
SELECT *, if(day_calls > 0, busy_calls / day_calls, NULL) AS busy_share
FROM hours
QUALIFY row_number() OVER (PARTITION BY vq_name, day ORDER BY busy_calls DESC, busy_start) = 1
