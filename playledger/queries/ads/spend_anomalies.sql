WITH daily AS (
    SELECT campaign_name, day, sum(spend) AS spend FROM costs GROUP BY ALL
),
compared AS (
    SELECT campaign_name, d.day, d.spend, median(p.spend::DECIMAL(36, 10)) AS usual,
           count(*)::INT AS baseline_days
    FROM daily d JOIN daily p USING (campaign_name)
    WHERE d.day - p.day BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT campaign_name, day, spend, usual::DOUBLE AS baseline, baseline_days,
       if(spend > usual, 'spike', 'drop') AS direction
FROM compared
WHERE baseline_days >= 7 AND usual > 0 AND (spend > 3 * usual OR 3 * spend < usual)
