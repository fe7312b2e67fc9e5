WITH pairs AS (
    SELECT
        ent_client AS raw_client,
        cagtfn_ent_client AS raw_derived,
        if(ent_client = '-', 'unassigned', ent_client) AS original,
        if(cagtfn_ent_client = '-', 'unassigned', cagtfn_ent_client) AS derived,
        count(*) AS interval_rows
    FROM queue_interval
    GROUP BY ALL
)
SELECT
    raw_client,
    raw_derived,
    flag AS use_original_client,
    trim(regexp_replace(if(flag = 1, original, derived), '[\t\n\r\xA0]', '', 'g'), ' ')
        AS ent_client,
    trim(regexp_replace(original, '[\t\n\r\xA0]', '', 'g'), ' ') AS or_ent_client,
    derived AS cagtfn_ent_client,
    interval_rows
FROM (SELECT *, unnest([0, 1]) AS flag FROM pairs)
