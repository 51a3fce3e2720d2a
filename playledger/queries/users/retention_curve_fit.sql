WITH shares AS (
    SELECT game_name, os, n, avg(active::INT) AS share
    FROM player_days WHERE n BETWEEN 1 AND 60 GROUP BY ALL HAVING share > 0
),
fits AS (
    SELECT game_name, os, count(*)::INT AS points, exp(regr_intercept(ln(share), ln(n))) AS a,
           regr_slope(ln(share), ln(n)) AS b
    FROM shares GROUP BY ALL HAVING points >= 3
)
SELECT *, least(1, a * 180 ** b) AS retention_180,
       1 + list_sum([least(1, a * n ** b) FOR n IN generate_series(1, 180)]) AS expected_days
FROM fits
