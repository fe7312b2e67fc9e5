-- One of each set of equal rows in fact_rows, which the enclosing statement defines.
FROM fact_rows WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (folded, spelling), unnest(spelling)
FROM (
    SELECT
        * EXCLUDE (vq_name, ent_client, or_ent_client, cagtfn_ent_client, ent_consortium),
        [lower(vq_name), lower(ent_client), lower(or_ent_client), lower(cagtfn_ent_client),
            lower(ent_consortium)] AS folded,
        min(struct_pack(vq_name, ent_client, or_ent_client, cagtfn_ent_client, ent_consortium))
            AS spelling
    FROM fact_rows
    GROUP BY ALL
)
