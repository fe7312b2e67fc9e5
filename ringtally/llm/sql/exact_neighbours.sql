-- The true five nearest by cosine of every fiftieth vector, from all pairs.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
        list_cosine_similarity(asked.vector, found.vector) AS score
    FROM usable AS asked
    JOIN usable AS found ON len(asked.vector) = len(found.vector) AND asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
