WITH lives AS (
    SELECT game_name, max(n)::INT AS lifetime, DATE '2024-02-29' - max(day) >= 14 AS gone
    FROM player_days WHERE active GROUP BY game_name, os, uid
),
counts AS (
    SELECT game_name, lifetime,
           sum(count(*)) OVER (PARTITION BY game_name ORDER BY lifetime DESC)::BIGINT AS at_risk,
           count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
    FROM lives GROUP BY game_name, lifetime
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY game_name ORDER BY lifetime) AS survival
FROM counts
