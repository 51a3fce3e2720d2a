SELECT game_name, day, count(*) AS active_users, sum(own)::BIGINT AS logins,
       max(own) AS max_user_logins
FROM (SELECT game_name, day, uid, count(*) AS own FROM logins GROUP BY ALL)
GROUP BY ALL
