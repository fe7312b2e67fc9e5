-- All intervals rolled up to their 25 keys.
SELECT
    ${interval_keys},
    sum(${summed_counters})::BIGINT,
    max(COLUMNS(['max_abandoned_time', 'max_accepted_time']))
FROM queue_interval
GROUP BY ALL
