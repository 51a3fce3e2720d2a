SELECT * FROM ads_staging WHERE imp_date IS DISTINCT FROM '2024-02-27'
UNION ALL
SELECT * FROM staged WHERE imp_date = '2024-02-27'
