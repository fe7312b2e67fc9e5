-- Every interval row with the first check that it fails.
WITH listed AS (
    SELECT
        *,
        [
            ans_0_to_10, ans_11_to_20, ans_21_to_30, ans_31_to_45, ans_46_to_60, ans_61_to_90,
            ans_181_to_360, ans_360_and_above
        ] AS bands,
        list_value(*${summed_counters}, max_abandoned_time, max_accepted_time) AS counters
    FROM queue_interval
)
SELECT
    * EXCLUDE (bands, counters),
    CASE
        WHEN row_date IS NULL OR coalesce(vq_name, '') IN ('', '-') THEN 'missing_key'
        WHEN entered + accepted + abandoned + abandoned_invite + abandoned_short IS NULL
            THEN 'missing_count'
        WHEN list_min(counters) < 0 THEN 'negative'
        WHEN accepted + abandoned + abandoned_invite > entered THEN 'over_entered'
        WHEN coalesce(list_sum(bands), 0) > accepted THEN 'over_accepted'
        ELSE 'ok'
    END AS verdict
FROM listed
