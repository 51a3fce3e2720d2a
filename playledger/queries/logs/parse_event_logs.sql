SELECT log_name, game_name, time AS event_time, day AS event_day, uid, os, received_at
FROM events WHERE time IS NOT NULL AND uid IS NOT NULL
