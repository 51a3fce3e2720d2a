SELECT game_name, uid, count(DISTINCT day)::INT AS active_days, max(day) AS last_active,
       (DATE '2024-02-29' - max(day))::INT AS days_away
FROM player_days WHERE active
GROUP BY ALL HAVING active_days >= 3 AND days_away BETWEEN 7 AND 30
