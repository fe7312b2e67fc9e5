SELECT
    row_date,
    vq_name,
    sum(accepted_time)::BIGINT AS answerspeed,
    sum(ans_0_to_10)::BIGINT AS ans_within_10sec,
    NULL::BIGINT AS ans_within_15sec,
    ans_within_10sec + sum(ans_11_to_20)::BIGINT AS ans_within_20sec,
    NULL::BIGINT AS ans_within_25sec,
    ans_within_20sec + sum(ans_21_to_30)::BIGINT AS ans_within_30sec,
    NULL::BIGINT AS ans_within_35sec,
    NULL::BIGINT AS ans_within_40sec,
    NULL::BIGINT AS ans_within_45sec,
    NULL::BIGINT AS ans_within_50sec,
    NULL::BIGINT AS ans_within_55sec,
    ans_within_30sec + (sum(ans_31_to_45) + sum(ans_46_to_60))::BIGINT AS ans_within_60sec,
    ans_within_60sec + sum(ans_61_to_90)::BIGINT AS ans_within_90sec,
    sum(accepted_thr)::BIGINT AS acceptable,
    sum(abandoned_time)::BIGINT AS abntime,
    sum(abn_svl)::BIGINT AS slvlabns,
    sum(abn_10)::BIGINT AS abnafter10sec,
    NULL::BIGINT AS abnafter20sec,
    NULL::BIGINT AS abnafter30sec,
    NULL::BIGINT AS maxinqueue,
    max(max_accepted_time) AS maxocwtime,
    max(max_abandoned_time) AS max_abandoned_time,
    (sum(ans_181_to_360) + sum(ans_360_and_above))::BIGINT AS ans_after_3mins,
    sum(abn_above_5)::BIGINT AS abn_after_5sec,
    sum(ans_300)::BIGINT AS ans_before_300sec,
    sum(abandoned_invite_time)::BIGINT AS abandoned_invite_time
FROM queue_interval
WHERE row_date IS NOT NULL
GROUP BY row_date, vq_name
