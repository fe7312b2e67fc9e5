SELECT
    row_date, vq_name, formula,
    (sum(engage_time) + if(formula = 'current', sum(consult_rcv_warm_engage_time), 0))::BIGINT
        AS talktime,
    (sum(wrap_time) + if(formula = 'current', sum(consult_rcv_warm_wrap_time), 0))::BIGINT
        AS acwtime,
    (sum(hold_time) + if(formula = 'current', sum(consult_rcv_warm_hold_time), 0))::BIGINT
        AS holdtime,
    (sum(engage_time) + sum(consult_rcv_warm_engage_time)
        + sum(wrap_time) + sum(consult_rcv_warm_wrap_time)
        + sum(hold_time) + sum(consult_rcv_warm_hold_time))::BIGINT AS aht_numerator,
    sum(accepted)::BIGINT AS aht_denominator,
    sum(hold)::BIGINT AS hold_calls,
    sum(transfer_init_agent)::BIGINT AS transferred,
    sum(engagementhandoff)::BIGINT AS transferred_calc
FROM (SELECT *, unnest(['legacy', 'current']) AS formula FROM queue_interval)
WHERE row_date IS NOT NULL
GROUP BY row_date, vq_name, formula
