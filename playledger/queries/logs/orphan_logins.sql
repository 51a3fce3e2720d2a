SELECT game_name, uid, count(*) AS logins, count(DISTINCT day) AS active_days,
       min(time) AS first_login, max(time) AS last_login
FROM logins
ANTI JOIN user_registry USING (game_name, uid)
ANTI JOIN registrations USING (game_name, uid)
GROUP BY ALL
