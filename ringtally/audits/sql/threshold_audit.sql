WITH waits AS (
    SELECT
        vq_name, accepted, accepted_thr,
        ans_0_to_10 AS by_10,
        by_10 + ans_11_to_20 AS by_20,
        by_20 + ans_21_to_30 AS by_30,
        by_30 + ans_31_to_45 AS by_45,
        by_45 + ans_46_to_60 AS by_60,
        by_60 + ans_61_to_90 AS by_90,
        accepted + accepted_thr + by_90 IS NOT NULL AS complete
    FROM queue_interval
    WHERE vq_name IS NOT NULL
),
compared AS (
    SELECT
        vq_name,
        threshold_seconds,
        listed_as IS NULL AS unlisted,
        sum(if(complete, accepted, 0)) AS answered,
        sum(if(complete, accepted_thr, 0))::BIGINT AS in_time,
        sum(CASE
            WHEN coalesce(threshold_seconds, 0) <= 0 THEN NULL
            WHEN NOT complete OR threshold_seconds < 10 THEN 0
            WHEN threshold_seconds < 20 THEN by_10
            WHEN threshold_seconds < 30 THEN by_20
            WHEN threshold_seconds < 45 THEN by_30
            WHEN threshold_seconds < 60 THEN by_45
            WHEN threshold_seconds < 90 THEN by_60
            ELSE by_90
        END)::BIGINT AS fewest_in_time,
        sum(CASE
            WHEN coalesce(threshold_seconds, 0) <= 0 THEN NULL
            WHEN NOT complete THEN 0
            WHEN threshold_seconds > 90 THEN accepted
            WHEN threshold_seconds > 60 THEN by_90
            WHEN threshold_seconds > 45 THEN by_60
            WHEN threshold_seconds > 30 THEN by_45
            WHEN threshold_seconds > 20 THEN by_30
            WHEN threshold_seconds > 10 THEN by_20
            ELSE by_10
        END)::BIGINT AS most_in_time,
        count(*) FILTER (NOT complete) AS incomplete_rows
    FROM waits
    LEFT JOIN (
        SELECT DISTINCT lower(trim(vq_name, ' ')) AS listed_as, threshold_seconds
        FROM queue_thresholds
    ) ON listed_as = lower(trim(vq_name, ' '))
    GROUP BY vq_name, threshold_seconds, listed_as
)
SELECT
    vq_name,
    threshold_seconds,
    CASE
        WHEN unlisted THEN 'missing'
        WHEN coalesce(threshold_seconds, 0) <= 0 THEN 'invalid'
        WHEN answered <= 0 THEN 'untested'
        WHEN in_time BETWEEN fewest_in_time AND most_in_time THEN 'consistent'
        ELSE 'contradicted'
    END AS status,
    in_time AS accepted_thr,
    fewest_in_time,
    most_in_time,
    incomplete_rows
FROM compared
