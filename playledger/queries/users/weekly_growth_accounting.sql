WITH weeks AS (
    SELECT game_name, os, uid, date_trunc('week', day)::DATE AS week_start,
           bool_or(active) AS played
    FROM player_days GROUP BY ALL
),
moves AS (
    SELECT *, lag(played) OVER (PARTITION BY game_name, os, uid ORDER BY week_start) AS had_played
    FROM weeks
)
SELECT game_name, week_start, count(*) FILTER (played) AS active,
       count(*) FILTER (had_played IS NULL) AS new_players,
       count(*) FILTER (played AND had_played) AS retained,
       count(*) FILTER (played AND NOT had_played) AS resurrected,
       count(*) FILTER (had_played AND NOT played) AS churned
FROM moves GROUP BY ALL
