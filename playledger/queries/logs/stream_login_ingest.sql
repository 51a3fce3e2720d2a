SELECT game_name, uid, time AS event_time, day AS event_day FROM logins
