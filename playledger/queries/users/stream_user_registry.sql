SELECT game_name, os, uid, min(reg_date) AS reg_date
FROM (SELECT * FROM users UNION ALL SELECT game_name, os, uid, day FROM registrations)
GROUP BY ALL
