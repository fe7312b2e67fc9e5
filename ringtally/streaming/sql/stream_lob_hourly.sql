WITH dimension AS (${lob_dimension})
SELECT
    date_trunc('hour', interval_start) AS hour_start,
    (
        SELECT min(lobbucket) FROM dimension
        WHERE dimension.vq_name = calls.vq_name AND row_date BETWEEN startdate AND enddate
    ) AS lobbucket,
    coalesce(sum(COLUMNS(['entered', 'accepted', 'accepted_thr', 'abandoned'])), 0)::BIGINT
FROM queue_interval AS calls
WHERE loaded_at <= interval_start + INTERVAL 24 HOUR
GROUP BY 1, 2
