WITH calls AS (
    SELECT
        month,
        coalesce(entered, 0) AS entered,
        coalesce(ent_client, 'unassigned') AS original,
        coalesce(cagtfn_ent_client, 'unassigned') AS derived
    FROM (${matched_client_names})
    WHERE month IS NOT NULL
)
SELECT
    month,
    client,
    sum(if(client = original, entered, 0))::BIGINT AS original_calls,
    sum(if(client = derived, entered, 0))::BIGINT AS derived_calls,
    sum(if(client <> original, entered, 0))::BIGINT AS gained_calls,
    sum(if(client <> derived, entered, 0))::BIGINT AS lost_calls
FROM (SELECT *, unnest(list_distinct([original, derived])) AS client FROM calls)
GROUP BY month, client
