SELECT *, clicks / nullif(impressions, 0) AS ctr, 1000 * spend / nullif(impressions, 0) AS cpm,
       spend / nullif(installs, 0) AS cpi
FROM (
    SELECT day, campaign_name, os, game_name, sum(spend) AS spend,
           sum(impressions) AS impressions, sum(clicks) AS clicks, sum(installs) AS installs
    FROM costs GROUP BY ALL
)
