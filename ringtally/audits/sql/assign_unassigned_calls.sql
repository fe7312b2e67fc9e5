WITH counted AS (
    SELECT month, ent_toaddress, cagtfn_ent_client AS client, count(*) AS interval_rows
    FROM (${matched_client_names})
    WHERE month IS NOT NULL AND ent_toaddress NOT IN ('', '-')
    GROUP BY ALL
),
proposals AS (
    SELECT
        month, ent_toaddress, client AS proposed_client,
        interval_rows / sum(interval_rows) OVER number_month AS support
    FROM counted
    WHERE client IS NOT NULL
    WINDOW number_month AS (PARTITION BY month, ent_toaddress)
    QUALIFY row_number() OVER (number_month ORDER BY interval_rows DESC, client) = 1
)
SELECT month, ent_toaddress, interval_rows AS unassigned_rows, proposed_client, support
FROM counted
LEFT JOIN proposals USING (month, ent_toaddress)
WHERE client IS NULL
