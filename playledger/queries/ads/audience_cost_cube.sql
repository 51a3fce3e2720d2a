SELECT grouping(game_name, os, age, gender)::INT AS rolled_up, game_name, os, age, gender,
       count(*) AS cost_rows, sum(spend) AS spend, sum(impressions) AS impressions,
       sum(installs) AS installs, sum(spend) / nullif(sum(installs), 0) AS cpi
FROM costs GROUP BY CUBE (game_name, os, age, gender) HAVING count(*) > 0
