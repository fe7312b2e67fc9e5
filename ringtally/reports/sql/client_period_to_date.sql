SELECT DISTINCT
    client,
    row_date,
    (sum(offered) OVER mtd)::BIGINT AS mtd_offered,
    (sum(offered) OVER qtd)::BIGINT AS qtd_offered,
    (sum(offered) OVER ytd)::BIGINT AS ytd_offered,
    sum(lost) OVER mtd / nullif(greatest(sum(calls) OVER mtd, 0), 0) AS mtd_abandon_rate,
    sum(lost) OVER qtd / nullif(greatest(sum(calls) OVER qtd, 0), 0) AS qtd_abandon_rate,
    sum(lost) OVER ytd / nullif(greatest(sum(calls) OVER ytd, 0), 0) AS ytd_abandon_rate
FROM (
    SELECT
        lower(ent_client) AS client, row_date, offered,
        coalesce(abncalls, 0) AS lost, offered_abr_denominator AS calls
    FROM stored_fact
)
WINDOW
    mtd AS (PARTITION BY client, date_trunc('month', row_date) ORDER BY row_date),
    qtd AS (PARTITION BY client, date_trunc('quarter', row_date) ORDER BY row_date),
    ytd AS (PARTITION BY client, date_trunc('year', row_date) ORDER BY row_date)
