SELECT ent_toaddress, sum(entered)::BIGINT AS calls, (sum(calls) OVER ())::BIGINT AS total_calls
FROM queue_interval
WHERE entered > 0 AND ent_toaddress NOT IN ('', '-')
GROUP BY ent_toaddress
QUALIFY calls >= 0.002 * total_calls
