WITH history AS (
    FROM (${queue_versions}) WHERE vq_name IS NOT NULL AND row_effective_dt <= row_expiration_dt
),
turning_days AS (
    SELECT DISTINCT vq_name, unnest([row_effective_dt, row_expiration_dt + 1]) AS first_day
    FROM history
),
counted AS (
    SELECT
        *,
        (
            SELECT count(*) FROM history
            WHERE history.vq_name = turning_days.vq_name
              AND first_day BETWEEN row_effective_dt AND row_expiration_dt
        ) AS versions
    FROM turning_days
),
run_starts AS (
    FROM counted
    QUALIFY versions IS DISTINCT FROM lag(versions) OVER (PARTITION BY vq_name ORDER BY first_day)
)
SELECT
    vq_name,
    first_day,
    lead(first_day) OVER (PARTITION BY vq_name ORDER BY first_day) - 1 AS last_day,
    versions,
    if(versions = 0, 'gap', 'overlap') AS kind
FROM run_starts
QUALIFY last_day IS NOT NULL AND versions <> 1
