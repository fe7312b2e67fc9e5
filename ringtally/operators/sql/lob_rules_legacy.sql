-- The organisations from before the reorganisation and their buckets.
WITH organisations (name, bucket) AS (
    VALUES
        ('rx hdp customer service', 'custservc'),
        ('rx prior authorization', 'prior authorization'),
        ('rx pharmacy help desk', 'pharmacy help desk'),
        ('rx specialty', 'specialty')
)
SELECT DISTINCT
    version.* EXCLUDE (source_sk),
    CASE
        WHEN bucket <> 'custservc' OR lower(level_2) <> 'consulting rx' THEN bucket
        WHEN level_2 IS NOT NULL THEN 'pharmacy consultants'
    END AS lobbucket
FROM queue_attributes AS version
JOIN organisations ON name = lower(level_1)
WHERE row_effective_dt < DATE '2020-05-24'
  AND included_in_executive_reporting = 1
  AND NOT contains(lower(vq_name), 'assist')
