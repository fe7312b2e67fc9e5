WITH refresh_plan (first_day, last_day, as_of, use_original_client) AS (
    VALUES (DATE '2022-06-15', DATE '2022-07-15', DATE '2022-06-15', false)
),
served AS (
    SELECT
        row_date,
        lob,
        if(
            row_date BETWEEN DATE '2021-01-10' AND DATE '2021-05-20',
            trim(regexp_replace(ent_client, '[\t\n\r\xA0]', '', 'g'), ' '),
            ent_client
        ) AS client,
        offered,
        handled
    FROM (${refreshed_fact})
    WHERE row_date NOT BETWEEN DATE '2019-12-10' AND DATE '2020-02-14'
),
both_tables AS (
    SELECT 'fact' AS table_name, * FROM served
    UNION ALL
    SELECT 'summary', row_date, lob, client, sum(offered), sum(handled) FROM served GROUP BY ALL
)
SELECT
    table_name,
    row_date,
    count(*) AS table_rows,
    count(DISTINCT client) AS clients,
    coalesce(sum(length(client)), 0)::BIGINT AS client_chars,
    coalesce(sum(offered), 0)::BIGINT AS offered,
    coalesce(sum(handled), 0)::BIGINT AS handled
FROM both_tables
GROUP BY table_name, row_date
