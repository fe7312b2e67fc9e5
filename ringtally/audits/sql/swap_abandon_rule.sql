WITH supplied AS (
    WITH refresh_plan (first_day, last_day, as_of, use_original_client) AS (
        VALUES (DATE '2020-01-01', DATE '2022-07-04', DATE '2020-01-01', false)
    ),
    rolled AS (
        SELECT
            *,
            coalesce(abandoned, 0) + coalesce(abandoned_invite, 0) AS lost,
            coalesce(consult_abandoned, 0) + coalesce(consult_abandoned_invite, 0) AS lost_consults
        FROM (${daily_rollup})
    )
    FROM (${finished_fact})
)
SELECT
    rule,
    date_trunc('month', row_date)::DATE AS month,
    lob,
    count(*) AS fact_rows,
    sum(COLUMNS([
        'offered', 'offered_withconsult', 'handled', 'abandoned', 'abncalls',
        'offered_abr_denominator'
    ]))::BIGINT
FROM (
    SELECT 'standard' AS rule, * FROM (${build_daily_fact})
    UNION ALL
    SELECT 'supplied', * FROM supplied
)
GROUP BY rule, month, lob
