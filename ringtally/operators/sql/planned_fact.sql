-- The fact rows of the days in refresh_plan (first_day, last_day, as_of, use_original_client),
-- which the enclosing statement defines.
WITH rolled AS (
    SELECT
        *,
        row_date >= DATE '2022-07-01' AS ringing_counts,
        abandoned + if(ringing_counts, abandoned_invite, 0) AS lost,
        consult_abandoned + if(ringing_counts, consult_abandoned_invite, 0) AS lost_consults
    FROM (${daily_rollup})
)
FROM (${finished_fact})
