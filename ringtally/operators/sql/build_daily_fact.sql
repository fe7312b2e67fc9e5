WITH refresh_plan (first_day, last_day, as_of, use_original_client) AS (
    VALUES (DATE '2020-01-01', DATE '2022-07-04', DATE '2020-01-01', false)
)
FROM (${planned_fact})
