WITH stored AS (SELECT * FROM valued_staging WHERE side = 'stored'),
signed AS (
    SELECT *, 1 AS sign FROM stored UNION ALL SELECT DISTINCT *, -1 FROM stored
)
SELECT imp_date, count(*) FILTER (sign = 1) AS staged_rows, sum(sign)::BIGINT AS surplus_rows,
       sum(sign * spend_value) AS surplus_spend, sum(sign * install_value) AS surplus_installs
FROM signed GROUP BY ALL HAVING surplus_rows > 0
