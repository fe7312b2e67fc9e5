WITH checked AS (
    SELECT
        date_trunc('month', row_date)::DATE AS month,
        offered <= 0 AS nothing_offered,
        offered IS DISTINCT FROM offered_abr_denominator AS offered_copies_differ,
        handled IS DISTINCT FROM aht_denominator AS handled_copies_differ,
        abandoned IS DISTINCT FROM abncalls AS abandoned_copies_differ,
        list_bool_or([
            coalesce(text, '') IN ('', '-')
            FOR text IN [
                ent_consortium, ent_contactconstituenttype, ent_function, ent_language,
                ent_programcd, ent_subfunction, ent_marketsegment,
                orx_cagaccount, orx_cagcarrier, orx_caggroup
            ]
        ]) AS attribute_missing,
        list_bool_or([
            regexp_matches(coalesce(name, ''), '^ | $$|[\t\n\r\xA0]')
            FOR name IN [ent_client, or_ent_client]
        ]) AS client_not_scrubbed,
        coalesce(
            ans_within_15sec, ans_within_25sec, ans_within_35sec, ans_within_40sec,
            ans_within_45sec, ans_within_50sec, ans_within_55sec,
            abnafter20sec, abnafter30sec, maxinqueue
        ) IS NOT NULL AS placeholder_filled
    FROM stored_fact
)
SELECT month, rule, count(*) FILTER (broken) AS breaking_rows, count(*) AS fact_rows
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule IN (* EXCLUDE (month)))
GROUP BY month, rule
HAVING breaking_rows > 0
