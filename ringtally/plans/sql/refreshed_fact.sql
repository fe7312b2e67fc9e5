-- The stored fact with the days in refresh_plan rebuilt.
FROM stored_fact
WHERE NOT EXISTS (FROM refresh_plan WHERE row_date BETWEEN first_day AND last_day)
UNION ALL
FROM (${planned_fact})
