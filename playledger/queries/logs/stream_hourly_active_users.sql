SELECT game_name, to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour_start,
       count(DISTINCT uid) AS active_users, count(*) AS logins
FROM logins GROUP BY ALL
