WITH RECURSIVE states AS (
    SELECT game_name, os, uid, day,
           CASE WHEN active THEN 'active'
                WHEN bool_or(active) OVER (PARTITION BY game_name, os, uid ORDER BY day
                                           ROWS 6 PRECEDING) THEN 'cooling'
                ELSE 'dormant' END AS state
    FROM player_days
),
moves AS (
    SELECT game_name, state AS target,
           lag(state) OVER (PARTITION BY game_name, os, uid ORDER BY day) AS origin
    FROM states QUALIFY day >= DATE '2024-02-02' AND origin IS NOT NULL
),
chances AS (
    SELECT game_name, origin AS state, target,
           count(*) / sum(count(*)) OVER (PARTITION BY game_name, origin) AS chance
    FROM moves GROUP BY game_name, origin, target
),
projection AS (
    SELECT game_name, day, state, count(*)::DOUBLE AS players
    FROM states WHERE day = DATE '2024-02-29' GROUP BY ALL
    UNION ALL
    SELECT game_name, day + 1, coalesce(target, state), sum(players * coalesce(chance, 1))
    FROM projection LEFT JOIN chances USING (game_name, state)
    WHERE day < DATE '2024-03-30' GROUP BY ALL
)
SELECT game_name, day, sum(if(state = 'active', players, 0)) AS active,
       sum(if(state = 'cooling', players, 0)) AS cooling,
       sum(if(state = 'dormant', players, 0)) AS dormant
FROM projection WHERE day > DATE '2024-02-29' GROUP BY ALL
