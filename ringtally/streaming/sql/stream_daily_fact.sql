WITH refresh_plan (first_day, last_day, as_of, use_original_client) AS (
    SELECT DISTINCT row_date, row_date, row_date, false FROM queue_interval
)
FROM (${planned_fact})
