SELECT
    row_date,
    vq_name,
    (sum(abandoned) + if(row_date >= DATE '2022-07-01', sum(abandoned_invite), 0))::BIGINT
        AS abandoned_calls,
    (sum(consult_abandoned)
        + if(row_date >= DATE '2022-07-01', sum(consult_abandoned_invite), 0))::BIGINT
        AS abandoned_consults
FROM queue_interval
GROUP BY row_date, vq_name
