SELECT ${interval_keys}, max_abandoned_time, max_accepted_time
FROM (${daily_rollup})
WHERE row_date BETWEEN DATE '2020-01-01' AND DATE '2022-07-04'
