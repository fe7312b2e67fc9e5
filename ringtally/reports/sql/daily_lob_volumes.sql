SELECT
    *,
    abandoned / offered AS abandon_rate,
    offered / sum(offered) OVER (PARTITION BY row_date) AS day_share
FROM (
    SELECT row_date, lob, coalesce(sum(COLUMNS(['offered', 'handled', 'abandoned'])), 0)::BIGINT
    FROM (${build_daily_fact})
    GROUP BY row_date, lob
)
