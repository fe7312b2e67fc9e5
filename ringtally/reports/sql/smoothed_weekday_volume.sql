WITH RECURSIVE series AS MATERIALIZED (
    SELECT * REPLACE (greatest(entered, 0) AS entered) FROM (${daily_queue_series})
),
smoothed AS (
    SELECT vq_name, row_date, entered, entered::DOUBLE AS baseline FROM series WHERE age < 7
    UNION ALL
    SELECT series.vq_name, series.row_date, series.entered, 0.3 * series.entered + 0.7 * baseline
    FROM smoothed
    JOIN series ON series.vq_name = smoothed.vq_name AND series.row_date = smoothed.row_date + 7
)
FROM smoothed
