SELECT imp_date, os, count(*) AS staged_rows, sum(spend_value) AS spend,
       sum(install_value) AS installs
FROM valued_staging WHERE side = 'fresh' GROUP BY ALL
