SELECT r.game_name, r.uid, r.time AS registered_at, min(l.time) AS first_login,
       count(l.time) > 0 AS activated
FROM registrations r
LEFT JOIN logins l ON l.game_name = r.game_name AND l.uid = r.uid
    AND l.time BETWEEN r.time AND r.time + INTERVAL 60 MINUTES
GROUP BY ALL
