SELECT * EXCLUDE (source_sk), count(*) AS copies
FROM queue_attributes
GROUP BY ALL
