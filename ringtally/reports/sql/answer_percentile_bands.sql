WITH summed AS (
    SELECT
        date_trunc('month', row_date)::DATE AS month,
        vq_name,
        greatest(coalesce(sum(accepted), 0), 0)::BIGINT AS answered,
        greatest(coalesce(sum(COLUMNS('^ans_\d+_')), 0), 0)::BIGINT
    FROM queue_interval
    WHERE row_date IS NOT NULL
    GROUP BY 1, 2
),
listed AS (SELECT month, vq_name, answered, list_value(*COLUMNS('^ans_')) AS known FROM summed),
completed AS (SELECT *, greatest(answered - list_sum(known), 0)::BIGINT AS gap FROM listed),
bands AS (
    SELECT
        month, vq_name, gap,
        unnest(known[1:6] || [gap] || known[7:8]) AS band_calls,
        unnest(range(9)) AS place,
        unnest(['0-10', '11-20', '21-30', '31-45', '46-60', '61-90', '91-180', '181-360', '360+'])
            AS label
    FROM completed
),
running AS (
    SELECT
        *,
        (sum(band_calls) OVER (PARTITION BY month, vq_name))::BIGINT AS calls,
        (sum(band_calls) OVER (PARTITION BY month, vq_name ORDER BY place))::BIGINT AS reached
    FROM bands
)
SELECT
    month, vq_name, calls, gap AS ans_91_to_180,
    arg_min(label, place) FILTER (reached >= 0.5 * calls) AS p50_band,
    arg_min(label, place) FILTER (reached >= 0.8 * calls) AS p80_band,
    arg_min(label, place) FILTER (reached >= 0.95 * calls) AS p95_band
FROM running
WHERE calls > 0
GROUP BY ALL
