WITH points AS (
    SELECT game_name, os, x,
           (SELECT count(*) FROM users u
            WHERE u.game_name = c.game_name AND u.os = c.os AND u.reg_date = c.day) AS y
    FROM (SELECT game_name, os, day, sum(installs) AS x FROM costs GROUP BY ALL) c
    SEMI JOIN users USING (game_name, os)
)
SELECT game_name, os, count(*) AS days, regr_intercept(y, x) AS organic,
       regr_slope(y, x) AS per_install, if(count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r2
FROM points GROUP BY ALL HAVING count(DISTINCT x) > 1
