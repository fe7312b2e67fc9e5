WITH refresh_plan (first_day, last_day, as_of, use_original_client) AS (
    VALUES (DATE '2019-12-31', DATE '2022-07-04', DATE '2019-12-31', true)
),
window_rows AS (${planned_fact})
FROM (${summarised_rows})
