-- The bucket rules since the reorganisation. A level lists its accepted values; an empty list
-- accepts any that is filled in, and a null is not tested.
WITH rules (priority, bucket, values_1, values_2, values_3, values_4) AS (
    VALUES
        (1, 'pharmacy consultants', ['rx hdp customer service', 'rx home delivery pharmacy'],
            ['assist & consult', 'consulting pharmacist'], ['rph'], NULL),
        (2, 'assist & escalation', ['rx hdp customer service'],
            ['assist & consult'], [], NULL),
        (3, 'assist & escalation', ['rx hdp customer service'],
            ['assist & escalation'], ['assist', 'escalation'], NULL),
        (4, 'assist & escalation', ['rx hdp customer service'],
            NULL, ['assist & escalation'], ['assist', 'escalation']),
        (5, 'assist & escalation', ['rx pbm customer service', 'rx pharmacy customer service'],
            ['assist & escalation'], ['assist_domestic', 'escalation_domestic'], NULL),
        (6, 'home delivery pharmacy', ['rx home delivery pharmacy'], NULL, ['capital rx'], NULL),
        (7, 'custservc',
            ['rx hdp customer service', 'rx pbm customer service', 'rx pharmacy customer service',
                'rx prior auth member', 'rx pbm prior auth member'],
            NULL, NULL, NULL),
        (8, 'pharmacy help desk', ['rx pharmacy help desk', 'rx pbm pharmacy help desk'],
            NULL, NULL, NULL),
        (9, 'prior authorization', ['rx prior authorization'], NULL, NULL, NULL),
        (10, 'specialty', ['rx specialty'], NULL, NULL, NULL),
        (11, NULL, ['rx home delivery pharmacy'], NULL, NULL, NULL)
)
SELECT version.* EXCLUDE (source_sk), first(bucket ORDER BY priority) AS lobbucket
FROM queue_attributes AS version
JOIN rules
  ON list_contains(values_1, lower(level_1))
 AND (values_2 IS NULL OR list_contains(values_2, lower(level_2)))
 AND (values_3 IS NULL OR list_contains(values_3, lower(level_3))
        OR len(values_3) = 0 AND level_3 IS NOT NULL)
 AND (values_4 IS NULL OR list_contains(values_4, lower(level_4)))
WHERE row_effective_dt >= DATE '2020-05-24'
  AND included_in_executive_reporting = 1
  AND NOT contains(lower(vq_name), 'assist')
GROUP BY ALL
