-- Names are one edit apart if they agree before some position and, skipping it, after it.
WITH names AS (
    SELECT ent_client AS name, length(ent_client) AS size, count(*) AS interval_rows
    FROM (${matched_client_names})
    WHERE ent_client IS NOT NULL
    GROUP BY ALL
)
SELECT a.name AS name_a, b.name AS name_b, a.interval_rows AS rows_a, b.interval_rows AS rows_b
FROM names AS a
JOIN names AS b ON a.name < b.name AND abs(a.size - b.size) <= 1
WHERE list_bool_or([
    left(a.name, i) = left(b.name, i)
        AND substr(a.name, i + if(a.size >= b.size, 2, 1))
            = substr(b.name, i + if(b.size >= a.size, 2, 1))
    FOR i IN range(greatest(a.size, b.size))
])
