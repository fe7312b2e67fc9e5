SELECT
    *,
    row_number() OVER ranking AS position,
    sum(work_seconds) OVER ranking / sum(work_seconds) OVER () AS cumulative_share
FROM (
    SELECT orx_cagcarrier, orx_cagaccount, orx_caggroup, sum(aht_numerator)::BIGINT AS work_seconds
    FROM stored_fact
    GROUP BY ALL
    HAVING work_seconds > 0
)
WINDOW ranking AS (ORDER BY work_seconds DESC, orx_cagcarrier, orx_cagaccount, orx_caggroup)
