WITH dimension AS (${lob_dimension}),
judged AS (
    SELECT
        vq_name, row_date, entered,
        CASE
            WHEN NOT EXISTS (FROM queue_attributes AS a WHERE a.vq_name = calls.vq_name)
                THEN 'unknown_queue'
            WHEN NOT EXISTS (
                FROM queue_attributes AS a
                WHERE a.vq_name = calls.vq_name
                  AND row_date BETWEEN row_effective_dt AND row_expiration_dt
            ) THEN 'no_version'
            WHEN NOT EXISTS (
                FROM dimension AS d
                WHERE d.vq_name = calls.vq_name AND row_date BETWEEN startdate AND enddate
            ) THEN 'not_eligible'
            WHEN NOT EXISTS (
                FROM dimension AS d
                WHERE d.vq_name = calls.vq_name AND row_date BETWEEN startdate AND enddate
                  AND lobbucket IS NOT NULL
            ) THEN 'no_bucket'
        END AS reason
    FROM queue_interval AS calls
    WHERE vq_name IS NOT NULL AND row_date IS NOT NULL
)
SELECT
    vq_name,
    reason,
    min(row_date) AS first_day,
    max(row_date) AS last_day,
    count(DISTINCT row_date) AS days,
    coalesce(sum(entered), 0)::BIGINT AS entered
FROM judged
WHERE reason IS NOT NULL
GROUP BY vq_name, reason
