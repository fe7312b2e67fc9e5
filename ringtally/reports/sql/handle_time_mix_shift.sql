WITH queues AS (
    SELECT
        lob, vq_name, date_trunc('month', row_date)::DATE AS month,
        sum(aht_numerator) AS seconds, sum(aht_denominator) AS calls
    FROM stored_fact
    WHERE aht_numerator IS NOT NULL AND aht_denominator > 0
    GROUP BY ALL
),
lobs AS (SELECT lob, month, sum(seconds) / sum(calls) AS aht FROM queues GROUP BY ALL)
SELECT
    lobs.lob,
    lobs.month,
    sum(earlier.seconds) / sum(earlier.calls) AS prior_aht,
    sum(coalesce(earlier.calls * later.seconds / later.calls, earlier.seconds)) / sum(earlier.calls)
        AS aht_at_prior_mix,
    aht
FROM lobs
JOIN queues AS earlier
  ON earlier.lob IS NOT DISTINCT FROM lobs.lob AND earlier.month + INTERVAL 1 MONTH = lobs.month
LEFT JOIN queues AS later
  ON later.lob IS NOT DISTINCT FROM lobs.lob
 AND later.month = lobs.month
 AND later.vq_name = earlier.vq_name
GROUP BY lobs.lob, lobs.month, aht
