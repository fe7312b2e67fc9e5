WITH placed AS (
    SELECT
        date_trunc('month', row_date)::DATE AS month,
        (
            SELECT first(level_1 ORDER BY row_effective_dt DESC, level_1 NULLS LAST)
            FROM queue_attributes AS a
            WHERE a.vq_name = calls.vq_name
              AND row_date BETWEEN row_effective_dt AND row_expiration_dt
        ) AS org_then,
        (
            SELECT first(level_1 ORDER BY row_effective_dt DESC, level_1 NULLS LAST)
            FROM queue_attributes AS a
            WHERE a.vq_name = calls.vq_name
              AND DATE '2022-09-30' BETWEEN row_effective_dt AND row_expiration_dt
        ) AS org_now,
        vq_name,
        entered
    FROM queue_interval AS calls
    WHERE row_date IS NOT NULL
)
SELECT
    month, org_then, org_now,
    coalesce(sum(entered), 0)::BIGINT AS entered,
    count(DISTINCT vq_name) AS queues
FROM placed
GROUP BY month, org_then, org_now
