WITH calls AS (
    SELECT
        vq_name,
        isodow(interval_start) AS weekday,
        2 * hour(interval_start) + minute(interval_start) // 30 AS slot,
        entered
    FROM queue_interval
    WHERE vq_name IS NOT NULL AND interval_start IS NOT NULL
),
grid AS (
    SELECT *, unnest(range(48)) AS slot, 0 AS entered
    FROM (SELECT DISTINCT vq_name, unnest(range(1, 8)) AS weekday FROM calls)
)
SELECT
    vq_name,
    weekday::INTEGER AS weekday,
    slot::INTEGER AS slot,
    sum(entered)::BIGINT AS entered,
    sum(entered) / nullif(greatest(sum(sum(entered)) OVER (PARTITION BY vq_name), 0), 0)
        AS week_share
FROM (FROM calls UNION ALL FROM grid) AS cells
GROUP BY vq_name, cells.weekday, cells.slot
