SELECT
    vq_name,
    time_bucket(INTERVAL 30 MINUTE, interval_start) - to_minutes(earlier) AS period_start,
    period_start + INTERVAL 2 HOUR AS period_end,
    sum(calls)::BIGINT AS entered,
    sum(hang_ups)::BIGINT AS lost,
    sum(hang_ups) / sum(calls) AS lost_rate
FROM (
    SELECT
        vq_name, interval_start, entered AS calls,
        coalesce(abandoned, 0) + coalesce(abandoned_invite, 0) AS hang_ups,
        unnest([0, 30, 60, 90]) AS earlier
    FROM queue_interval
    WHERE vq_name IS NOT NULL AND interval_start IS NOT NULL
)
GROUP BY 1, 2
HAVING sum(calls) >= 20 AND 5 * sum(hang_ups) > sum(calls)
