WITH islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY game_name, os, uid ORDER BY n) AS island
    FROM player_days WHERE active
),
spells AS (
    SELECT game_name, os, uid, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
    FROM islands GROUP BY game_name, os, uid, island
)
SELECT game_name, os, uid, row_number() OVER in_order::INT AS spell_no, first_day, last_day, days,
       (first_day - lag(last_day) OVER in_order - 1)::INT AS gap_before,
       last_day = DATE '2024-02-29' AS ongoing
FROM spells
WINDOW in_order AS (PARTITION BY game_name, os, uid ORDER BY first_day)
