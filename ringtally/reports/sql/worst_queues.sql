WITH queues AS (
    SELECT
        date_trunc('month', row_date)::DATE AS month, lob, vq_name,
        sum(offered_abr_denominator)::BIGINT AS calls, sum(abncalls)::BIGINT AS lost
    FROM stored_fact
    WHERE abncalls IS NOT NULL
    GROUP BY ALL
    HAVING calls >= 30
)
SELECT
    month,
    lob,
    (row_number() OVER (
        PARTITION BY month, lob ORDER BY lost / calls DESC, calls DESC, vq_name
    ))::INTEGER AS position,
    vq_name,
    calls AS offered,
    lost AS abncalls,
    lost / calls AS abandon_rate
FROM queues
QUALIFY position <= 5
