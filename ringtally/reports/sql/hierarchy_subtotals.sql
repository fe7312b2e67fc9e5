WITH placed AS (
    SELECT
        *,
        (
            SELECT first(
                [level_1, level_2, level_3, level_4]
                ORDER BY row_effective_dt DESC, level_1, level_2, level_3, level_4
            )
            FROM queue_attributes AS a
            WHERE a.vq_name = calls.vq_name
              AND row_date BETWEEN row_effective_dt AND row_expiration_dt
        ) AS path,
        unnest([0, 1, 2, 3, 4]) AS depth
    FROM queue_interval AS calls
    WHERE row_date IS NOT NULL
)
SELECT
    date_trunc('month', row_date)::DATE AS month,
    depth,
    if(depth >= 1, path[1], NULL) AS level_1,
    if(depth >= 2, path[2], NULL) AS level_2,
    if(depth >= 3, path[3], NULL) AS level_3,
    if(depth >= 4, path[4], NULL) AS level_4,
    coalesce(sum(COLUMNS(['entered', 'accepted', 'abandoned'])), 0)::BIGINT,
    count(DISTINCT vq_name) AS queues
FROM placed
GROUP BY 1, 2, 3, 4, 5, 6
