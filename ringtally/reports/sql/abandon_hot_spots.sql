WITH taken AS (
    SELECT
        vq_name, ent_sector, ent_language, ent_contactconstituenttype, ent_function,
        ent_subfunction, media_name, entered, abandoned
    FROM queue_interval
    WHERE entered > 0 AND abandoned IS NOT NULL
),
slices AS (
    SELECT
        * EXCLUDE (entered, abandoned),
        7 - bit_count(grouping(
            vq_name, ent_sector, ent_language, ent_contactconstituenttype, ent_function,
            ent_subfunction, media_name
        )) AS fixed,
        sum(entered) AS calls,
        sum(abandoned) AS lost,
        max(sum(entered)) OVER () AS all_calls,
        (SELECT sum(abandoned) FROM taken) AS all_lost
    FROM taken
    GROUP BY CUBE (
        vq_name, ent_sector, ent_language, ent_contactconstituenttype, ent_function,
        ent_subfunction, media_name
    )
)
SELECT
    * EXCLUDE (fixed, calls, lost, all_calls, all_lost, texts),
    calls::BIGINT AS entered,
    lost::BIGINT AS abandoned,
    (lost / calls) / (all_lost / all_calls) AS lift
FROM (SELECT *, list_value(*COLUMNS('^(vq|ent|media)_')) AS texts FROM slices)
WHERE fixed BETWEEN 1 AND 3
  AND fixed = len([text FOR text IN texts IF text NOT IN ('', '-')])
  AND all_lost > 0
  AND 200 * calls >= all_calls
  AND 4 * lost * all_calls >= 5 * calls * all_lost
