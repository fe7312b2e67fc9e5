WITH texts AS (
    SELECT
        date_trunc('month', row_date)::DATE AS month,
        COLUMNS('^(lob|vq_|ent_|cagtfn_|orx_|media_|interaction_.*_code)')
    FROM queue_interval
),
cells AS (
    SELECT
        *,
        if(value IN ('', '-'), NULL, value) AS real_value,
        count(*) OVER (PARTITION BY month, attribute, value) AS frequency
    FROM texts UNPIVOT INCLUDE NULLS (value FOR attribute IN (* EXCLUDE (month)))
)
SELECT
    month,
    attribute,
    count(*) AS interval_rows,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(*) FILTER (value = '-') AS dash_rows,
    count(DISTINCT real_value) AS distinct_values,
    arg_min(real_value, (-frequency, real_value)) AS top_value,
    max(length(real_value))::INTEGER AS max_length
FROM cells
GROUP BY month, attribute
