SELECT
    vq_name,
    date_trunc('month', row_date)::DATE AS month,
    count(DISTINCT (orx_cagcarrier, orx_cagaccount, orx_caggroup)) AS client_groups
FROM queue_interval
WHERE vq_name IS NOT NULL AND row_date IS NOT NULL AND entered > 0
  AND COLUMNS('^orx_') NOT IN ('', '-')
GROUP BY vq_name, ROLLUP (month)
