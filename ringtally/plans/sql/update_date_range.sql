FROM (${delete_date_range})
UNION ALL
SELECT * REPLACE (
    trim(regexp_replace(ent_client, '[\t\n\r\xA0]', '', 'g'), ' ') AS ent_client,
    trim(regexp_replace(or_ent_client, '[\t\n\r\xA0]', '', 'g'), ' ') AS or_ent_client
)
FROM stored_fact
WHERE row_date BETWEEN DATE '2020-01-01' AND DATE '2022-07-04'
