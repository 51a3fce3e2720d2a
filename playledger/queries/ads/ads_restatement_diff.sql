SELECT imp_date, campaign_name,
       sum(if(side = 'stored', spend_value, 0)) AS stored_spend,
       sum(if(side = 'fresh', spend_value, 0)) AS fresh_spend,
       sum(if(side = 'stored', install_value, 0)) AS stored_installs,
       sum(if(side = 'fresh', install_value, 0)) AS fresh_installs
FROM valued_staging
WHERE imp_date IN (SELECT imp_date FROM staged INTERSECT SELECT imp_date FROM ads_staging)
GROUP BY ALL
HAVING stored_spend <> fresh_spend OR stored_installs <> fresh_installs
