SELECT game_name, os, reg_date, n::INT AS day_n, count(*) AS cohort_size,
       count(*) FILTER (active) AS retained,
       count(*) FILTER (contains(bitmap[n + 1:], '1')) AS rolling_retained,
       avg(active::INT) AS retention
FROM player_days WHERE n IN (1, 3, 7, 14, 30, 60, 90) GROUP BY ALL
