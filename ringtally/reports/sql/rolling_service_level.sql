SELECT DISTINCT
    vq_name,
    row_date,
    (sum(offered) OVER one_week)::BIGINT AS offered_7d,
    (sum(offered) OVER four_weeks)::BIGINT AS offered_28d,
    if(offered_7d > 0, sum(ans_within_30sec) OVER one_week / offered_7d, NULL) AS level_7d,
    if(offered_28d > 0, sum(ans_within_30sec) OVER four_weeks / offered_28d, NULL) AS level_28d
FROM stored_fact
WHERE ans_within_30sec IS NOT NULL
WINDOW
    one_week AS (PARTITION BY vq_name ORDER BY row_date RANGE INTERVAL 6 DAY PRECEDING),
    four_weeks AS (PARTITION BY vq_name ORDER BY row_date RANGE INTERVAL 27 DAY PRECEDING)
