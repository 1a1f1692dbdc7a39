SELECT DATE '2023-10-01' AS first_day, DATE '2023-12-31' AS as_of
