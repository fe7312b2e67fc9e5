FROM stored_fact
WHERE row_date NOT BETWEEN DATE '2020-01-01' AND DATE '2022-07-04'
