WITH reported AS (
    SELECT
        lower(ent_client) AS client, row_date,
        sum(acceptable) AS in_time, sum(offered) AS calls,
        row_number() OVER (PARTITION BY lower(ent_client) ORDER BY row_date) AS day_number
    FROM stored_fact
    WHERE ent_client IS NOT NULL AND acceptable IS NOT NULL
    GROUP BY 1, 2
    HAVING calls > 0
),
breaches AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY client ORDER BY row_date) AS streak
    FROM reported
    WHERE 5 * in_time < 4 * calls
)
SELECT
    client,
    min(row_date) AS first_day,
    max(row_date) AS last_day,
    count(*) AS breach_days,
    sum(calls)::BIGINT AS offered,
    sum(in_time) / sum(calls) AS service_level
FROM breaches
GROUP BY client, streak
HAVING count(*) >= 3
