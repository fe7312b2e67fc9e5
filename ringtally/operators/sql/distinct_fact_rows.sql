WITH fact_rows AS (FROM stored_fact)
FROM (${collapsed_rows})
