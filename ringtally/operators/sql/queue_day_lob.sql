WITH dimension AS (${lob_dimension})
SELECT DISTINCT
    row_date, calls.vq_name, ent_sector, lobbucket,
    CASE
        WHEN lobbucket IS DISTINCT FROM 'custservc' THEN lobbucket
        WHEN ent_sector <> '-' THEN ent_sector
        ELSE 'unknown'
    END AS lob,
    if(lobbucket = 'custservc', 'custsrvc', NULL) AS callcenter_segment
FROM queue_interval AS calls
LEFT JOIN dimension
  ON dimension.vq_name = calls.vq_name AND startdate <= row_date AND row_date <= enddate
