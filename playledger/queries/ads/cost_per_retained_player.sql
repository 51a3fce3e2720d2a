SELECT *, spend / nullif(retained_d7, 0) AS cost_per_retained
FROM (
    SELECT date_trunc('week', day)::DATE AS week_start, game_name, os, sum(spend) AS spend
    FROM costs WHERE day <= DATE '2024-02-22' GROUP BY ALL
)
JOIN (
    SELECT date_trunc('week', reg_date)::DATE AS week_start, game_name, os, count(*) AS players,
           count(*) FILTER (active) AS retained_d7
    FROM player_days WHERE n = 7 GROUP BY ALL
) USING (week_start, game_name, os)
