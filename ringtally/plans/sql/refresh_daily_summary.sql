WITH window_rows AS (
    FROM stored_fact WHERE row_date BETWEEN DATE '2020-01-01' AND DATE '2022-07-04'
)
FROM (${summarised_rows})
