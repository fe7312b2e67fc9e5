SELECT
    vq_name,
    CASE
        WHEN NOT regexp_matches(lower(vq_name), 'xf|sharedivr') THEN 'plain'
        WHEN contains(lower(vq_name), 'xfr') AND EXISTS (
            FROM queue_attributes AS version
            WHERE version.vq_name = queues.vq_name
              AND contains(lower(level_1), 'rx')
              AND row_expiration_dt >= DATE '2020-01-01'
        ) THEN 'excepted'
        ELSE 'excluded'
    END AS status,
    interval_rows
FROM (SELECT vq_name, count(*) AS interval_rows FROM queue_interval GROUP BY ALL) AS queues
