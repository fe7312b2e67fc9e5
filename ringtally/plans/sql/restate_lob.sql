WITH confirmed AS (
    SELECT
        version.vq_name,
        lobbucket,
        row_effective_dt, row_expiration_dt, startdate, enddate
    FROM queue_attributes AS version
    JOIN (${lob_dimension}) AS dimension USING (vq_name, level_2, level_3)
    WHERE business_org_name = level_1
      AND included_in_executive_reporting = 1
      AND lower(level_2) <> 'assist'
)
SELECT * REPLACE (
    if(
        row_date BETWEEN DATE '2020-01-01' AND DATE '2022-07-04',
        (
            SELECT min(lobbucket)
            FROM confirmed
            WHERE confirmed.vq_name = stored_fact.vq_name
              AND row_date BETWEEN row_effective_dt AND row_expiration_dt
              AND row_date BETWEEN startdate AND enddate
        ),
        lob
    ) AS lob
)
FROM stored_fact
