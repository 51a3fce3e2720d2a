WITH daily AS (
    SELECT campaign_name, day, sum(spend) AS spend, sum(installs) AS installs
    FROM costs GROUP BY ALL
)
SELECT campaign_name, d.day,
       sum(p.spend) FILTER (d.day - p.day < 7) AS spend_7d,
       sum(p.installs) FILTER (d.day - p.day < 7) AS installs_7d,
       spend_7d / nullif(installs_7d, 0) AS cpi_7d,
       sum(p.spend) FILTER (d.day - p.day BETWEEN 7 AND 13)
           / nullif(sum(p.installs) FILTER (d.day - p.day BETWEEN 7 AND 13), 0) AS cpi_prior_7d,
       sum(p.spend) AS spend_to_date
FROM daily d JOIN daily p USING (campaign_name)
WHERE p.day <= d.day
GROUP BY campaign_name, d.day
