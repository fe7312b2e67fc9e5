WITH RECURSIVE names AS (${matched_client_names}),
links (client, other) AS (
    SELECT DISTINCT unnest([ent_client, cagtfn_ent_client]), unnest([cagtfn_ent_client, ent_client])
    FROM names
),
reachable (client, relative) AS (
    SELECT client, client FROM links WHERE client IS NOT NULL
    UNION
    SELECT reachable.client, other
    FROM reachable
    JOIN links ON links.client = relative AND other IS NOT NULL
)
SELECT client, min(relative) AS family, count(*) AS family_size
FROM reachable
GROUP BY client
