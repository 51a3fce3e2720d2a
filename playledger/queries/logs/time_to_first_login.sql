SELECT a.game_name, a.uid, registered_at, min(l.time) AS first_login,
       min(l.time) FILTER (l.day > reg_date) AS first_return,
       (epoch_us(min(l.time)) - epoch_us(registered_at)) / 1e6 AS delay_seconds
FROM (SELECT game_name, uid, min(time) AS registered_at, min(day) AS reg_date
      FROM registrations GROUP BY ALL) a
LEFT JOIN logins l ON l.game_name = a.game_name AND l.uid = a.uid AND l.time >= registered_at
GROUP BY a.game_name, a.uid, registered_at
