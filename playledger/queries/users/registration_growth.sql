WITH daily AS (
    SELECT game_name, os, reg_date, count(*) AS new_users,
           count(*) FILTER (EXISTS (
               SELECT 1 FROM users o
               WHERE o.game_name = u.game_name AND o.uid = u.uid AND o.reg_date < u.reg_date))
               AS second_os_users
    FROM users u GROUP BY ALL
)
SELECT *, sum(new_users) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS new_users_7d,
       sum(new_users) OVER timeline::BIGINT AS total_users
FROM daily
WINDOW timeline AS (PARTITION BY game_name, os ORDER BY reg_date)
