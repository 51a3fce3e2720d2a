WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, game_name, campaign_name,
           sum(installs) AS installs, sum(spend) AS spend
    FROM costs GROUP BY ALL HAVING sum(installs) > 0
)
SELECT week_start, game_name,
       row_number() OVER (league ORDER BY installs DESC, spend, campaign_name)::INT AS place,
       campaign_name, installs, spend, installs / sum(installs) OVER league AS install_share
FROM weekly
WINDOW league AS (PARTITION BY week_start, game_name)
QUALIFY place <= 5
