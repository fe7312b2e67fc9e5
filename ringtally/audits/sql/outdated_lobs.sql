WITH dimension AS (${lob_dimension}),
judged AS (
    SELECT
        *,
        (
            SELECT bool_or(lob IS NOT DISTINCT FROM CASE
                WHEN lobbucket IS DISTINCT FROM 'custservc' THEN lobbucket
                WHEN ent_sector <> '-' THEN ent_sector
                ELSE 'unknown'
            END)
            FROM dimension
            WHERE dimension.vq_name = stored_fact.vq_name
              AND row_date BETWEEN startdate AND enddate
        ) AS agrees
    FROM stored_fact
)
SELECT
    vq_name,
    lob,
    min(row_date) AS first_day,
    max(row_date) AS last_day,
    count(*) AS fact_rows,
    sum(offered)::BIGINT AS offered
FROM judged
WHERE NOT coalesce(agrees, lob IS NULL)
GROUP BY vq_name, lob
