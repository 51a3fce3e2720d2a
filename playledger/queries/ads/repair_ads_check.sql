SELECT * FROM staged WHERE imp_date = '2024-02-27'
