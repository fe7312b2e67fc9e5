FROM stored_fact
UNION ALL
FROM (${build_daily_fact})
