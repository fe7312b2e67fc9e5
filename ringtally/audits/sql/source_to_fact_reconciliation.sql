WITH dimension AS (${lob_dimension}),
traced AS (
    SELECT
        row_date,
        coalesce(accepted, 0) AS calls,
        CASE
            WHEN coalesce(status, 'excluded') = 'excluded' THEN 'excluded'
            WHEN accepted + abandoned + if(row_date >= DATE '2022-07-01', abandoned_invite, 0) > 0
                THEN 'remains'
            ELSE 'unoffered'
        END AS fate,
        (
            SELECT greatest(count(*) - 1, 0) FROM dimension
            WHERE dimension.vq_name = rolled.vq_name AND row_date BETWEEN startdate AND enddate
        ) AS extra_matches
    FROM (${rollup_interval_sums}) AS rolled
    LEFT JOIN (${reportable_queues}) USING (vq_name)
),
fact AS (SELECT row_date, sum(handled) AS handled FROM (${build_daily_fact}) GROUP BY row_date)
SELECT
    row_date,
    sum(calls)::BIGINT AS source_calls,
    sum(if(fate = 'excluded', calls, 0))::BIGINT AS excluded_calls,
    sum(if(fate = 'unoffered', calls, 0))::BIGINT AS unoffered_calls,
    sum(if(fate = 'remains', calls * extra_matches, 0))::BIGINT AS fanout_calls,
    (sum(if(fate = 'remains', calls * (extra_matches + 1), 0)) - coalesce(handled, 0))::BIGINT
        AS collapsed_calls,
    coalesce(handled, 0)::BIGINT AS fact_calls
FROM traced
LEFT JOIN fact USING (row_date)
GROUP BY row_date, handled
