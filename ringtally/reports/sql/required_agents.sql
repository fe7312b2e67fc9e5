WITH RECURSIVE summed AS (
    SELECT
        vq_name, interval_start, sum(entered) AS calls, sum(accepted) AS answered,
        sum(coalesce(engage_time, 0) + coalesce(hold_time, 0) + coalesce(wrap_time, 0)) AS work
    FROM queue_interval
    WHERE vq_name IS NOT NULL AND interval_start IS NOT NULL
    GROUP BY ALL
    HAVING calls > 0 AND answered > 0 AND work > 0
),
-- Adds one agent at a time. blocked is the Erlang B probability.
staffed AS (
    SELECT
        vq_name, interval_start, work / answered AS seconds, calls * seconds / 1800 AS traffic,
        0::BIGINT AS agents, 1::DOUBLE AS blocked, 0::DOUBLE AS service_level
    FROM summed
    UNION ALL
    SELECT
        vq_name, interval_start, seconds, traffic,
        agents + 1 AS n,
        traffic * blocked / (n + traffic * blocked) AS b,
        if(n > traffic, 1 - n * b / (n - traffic * (1 - b)) * exp((traffic - n) * 20 / seconds), 0)
    FROM staffed
    WHERE service_level < 0.8
)
SELECT vq_name, interval_start, traffic, agents, service_level
FROM staffed
WHERE service_level >= 0.8
