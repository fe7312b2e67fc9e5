-- The size of the sample, the total that it estimates, and the standard error of that estimate.
WITH strata AS (
    SELECT count(*) AS size, sum(offered) AS calls, var_samp(offered) AS variance
    FROM stored_fact
    GROUP BY date_trunc('month', row_date), lob
)
SELECT
    sum(least(size, 10))::BIGINT AS draws,
    sum(calls)::BIGINT AS total,
    sqrt(sum(size * greatest(size - 10, 0) * variance / 10)) AS error
FROM strata
