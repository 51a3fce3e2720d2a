WITH counted AS (
    SELECT game_name, os, count(*) FILTER (active) AS played
    FROM player_days WHERE day > DATE '2024-02-29' - 28
    GROUP BY game_name, os, uid HAVING count(*) = 28
)
SELECT game_name, os, active_days, count(*) FILTER (played = active_days) AS players,
       avg((played = active_days)::INT) AS share,
       avg((played >= active_days)::INT) AS share_at_least
FROM (SELECT *, unnest(range(29))::INT AS active_days FROM counted)
GROUP BY ALL
