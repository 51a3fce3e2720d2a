WITH calendar AS (SELECT DISTINCT game_name, day FROM player_days),
counted AS (
    SELECT game_name, uid, day + ago::INT AS day, ago
    FROM (SELECT game_name, uid, day, unnest(range(30)) AS ago FROM player_days WHERE active)
)
SELECT game_name, day, count(DISTINCT uid) FILTER (ago = 0) AS dau,
       count(DISTINCT uid) FILTER (ago < 7) AS wau, count(DISTINCT uid) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM calendar LEFT JOIN counted USING (game_name, day)
GROUP BY game_name, day
