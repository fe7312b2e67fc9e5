SELECT
    vq_name,
    max(row_date) AS last_row_date,
    max(loaded_at) AS last_loaded_at,
    max(max(row_date)) OVER () AS skilldatalastupdatedate,
    (skilldatalastupdatedate - last_row_date)::INTEGER AS days_behind
FROM queue_interval
GROUP BY vq_name
