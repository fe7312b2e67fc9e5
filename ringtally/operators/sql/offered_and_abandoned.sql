WITH days AS (
    SELECT
        row_date,
        vq_name,
        sum(accepted) AS answered,
        sum(abandoned_invite) AS ringing,
        sum(abandoned) + if(row_date >= DATE '2022-07-01', ringing, 0) AS lost,
        sum(consult_accepted) + sum(consult_abandoned)
            + if(row_date >= DATE '2022-07-01', sum(consult_abandoned_invite), 0) AS consults,
        sum(entered) - sum(abandoned_short) AS legacy_calls,
        sum(consult_entered) - sum(consult_abandoned_short) AS legacy_consults
    FROM queue_interval
    WHERE row_date IS NOT NULL
    GROUP BY row_date, vq_name
),
formulas AS (
    SELECT *, 'current' AS formula, answered + lost AS calls, consults AS extra FROM days
    UNION ALL
    SELECT *, 'legacy', legacy_calls, legacy_consults FROM days
)
SELECT
    row_date, vq_name, formula,
    calls::BIGINT AS offered,
    (calls + extra)::BIGINT AS offered_withconsult,
    answered::BIGINT AS handled,
    lost::BIGINT AS abandoned,
    ringing::BIGINT AS abandoned_wait_ring,
    lost::BIGINT AS abncalls,
    calls::BIGINT AS offered_abr_denominator
FROM formulas
WHERE calls > 0
