WITH weeks AS (
    SELECT orx_cagcarrier, date_trunc('week', row_date)::DATE AS week, sum(offered) AS calls
    FROM stored_fact
    GROUP BY ALL
)
SELECT
    orx_cagcarrier,
    week,
    coalesce(calls, 0)::BIGINT AS offered,
    coalesce(earlier_calls, 0)::BIGINT AS prior_offered,
    if(prior_offered > 0, offered / prior_offered, NULL) AS ratio
FROM weeks
FULL JOIN (SELECT orx_cagcarrier, week + 364 AS week, calls AS earlier_calls FROM weeks)
    USING (orx_cagcarrier, week)
WHERE week <= (SELECT max(week) FROM weeks)
