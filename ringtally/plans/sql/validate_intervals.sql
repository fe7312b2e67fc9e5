SELECT row_date, verdict, count(*) AS interval_rows, coalesce(sum(entered), 0)::BIGINT AS entered
FROM (${judged_intervals})
GROUP BY row_date, verdict
