WITH history AS (${merge_queue_changes}),
dimension AS (
    WITH queue_attributes AS (SELECT *, 0 AS source_sk FROM history)
    FROM (${lob_dimension})
),
marked AS (
    SELECT
        *,
        EXISTS (
            FROM queue_changes AS edit
            WHERE edit.vq_name = stored.vq_name
              AND change_type IN ('set', 'retire')
              AND change_date <= row_date
        ) AS touched,
        (
            SELECT min(lobbucket) FROM dimension
            WHERE dimension.vq_name = stored.vq_name AND row_date BETWEEN startdate AND enddate
        ) AS bucket
    FROM stored_fact AS stored
)
SELECT
    date_trunc('month', row_date)::DATE AS month,
    vq_name,
    CASE
        WHEN NOT touched THEN lob
        WHEN bucket = 'custservc' THEN coalesce(nullif(ent_sector, '-'), 'unknown')
        ELSE bucket
    END AS lob,
    if(touched, if(bucket = 'custservc', 'custsrvc', NULL), callcenter_segment)
        AS callcenter_segment,
    touched,
    count(*) AS fact_rows,
    sum(offered)::BIGINT AS offered
FROM marked
GROUP BY 1, 2, 3, 4, 5
