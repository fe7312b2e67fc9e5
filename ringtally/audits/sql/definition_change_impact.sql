WITH definitions AS (
    SELECT
        date_trunc('month', row_date)::DATE AS month,
        cagtfn_ent_client,
        greatest(coalesce(entered - abandoned_short, 0), 0) AS legacy,
        greatest(coalesce(accepted + abandoned, 0), 0) AS waiting,
        greatest(coalesce(accepted + abandoned + abandoned_invite, 0), 0) AS ringing
    FROM (${daily_rollup})
    WHERE row_date IS NOT NULL
)
SELECT
    month,
    cagtfn_ent_client,
    sum(legacy)::BIGINT AS offered_legacy,
    sum(waiting)::BIGINT AS offered_waiting,
    sum(ringing)::BIGINT AS offered_ringing,
    count(*) AS rollup_rows,
    count(*) FILTER (legacy <> waiting OR waiting <> ringing) AS differing_rows
FROM definitions
GROUP BY month, cagtfn_ent_client
