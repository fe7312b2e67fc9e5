FROM queue_interval
WHERE interval_start IS NULL OR loaded_at > interval_start + INTERVAL 24 HOUR
