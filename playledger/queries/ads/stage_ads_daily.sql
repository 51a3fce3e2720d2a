SELECT * FROM staged WHERE imp_date = '2024-03-01'
