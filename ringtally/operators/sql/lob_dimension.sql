WITH legacy AS (${lob_rules_legacy}),
redrawn AS (${lob_rules_current})
SELECT DISTINCT
    vq_name, level_1 AS business_org_name, lobbucket, level_2, level_3,
    row_effective_dt AS startdate, row_expiration_dt AS enddate
FROM (FROM legacy UNION ALL FROM redrawn)
