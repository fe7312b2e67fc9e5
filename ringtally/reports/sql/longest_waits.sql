SELECT vq_name, year(row_date) AS year, list(max_accepted_time) AS waits
FROM queue_interval
WHERE row_date IS NOT NULL AND max_accepted_time IS NOT NULL AND accepted > 0
GROUP BY ALL
