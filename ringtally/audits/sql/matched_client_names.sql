-- Interval rows with both client names in the form in which they are matched.
SELECT
    date_trunc('month', row_date)::DATE AS month,
    ent_toaddress,
    entered,
    nullif(nullif(lower(trim(regexp_replace(
        COLUMNS(['ent_client', 'cagtfn_ent_client']), '[\t\n\r\xA0]', '', 'g'
    ), ' ')), ''), '-')
FROM queue_interval
