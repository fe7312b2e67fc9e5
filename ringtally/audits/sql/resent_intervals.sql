WITH kinds AS (
    SELECT *, coalesce(list_min(list_value(*${summed_counters})) < 0, false) AS reverses
    FROM queue_interval
),
repeats AS (
    SELECT
        row_date,
        count(*) AS arrived,
        if(interval_start IS NULL, 0, count(*) - 1) AS resent,
        sum(entered) AS calls
    FROM kinds
    GROUP BY ${interval_keys}, interval_start, reverses
),
standing AS (
    SELECT row_date, coalesce(sum(entered), 0)::BIGINT AS entered_once
    FROM (${latest_intervals})
    GROUP BY row_date
)
SELECT
    row_date,
    sum(arrived)::BIGINT AS interval_rows,
    sum(resent)::BIGINT AS resent_rows,
    coalesce(sum(calls), 0)::BIGINT AS entered,
    entered_once
FROM repeats
JOIN standing USING (row_date)
GROUP BY row_date, entered_once
