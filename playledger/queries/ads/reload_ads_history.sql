SELECT imp_date, campaign_name, adset_name, os, age, gender, date_start, date_stop,
       spend, impressions, reach, clicks, "install"
FROM valued_staging
WHERE side = if(day BETWEEN DATE '2024-02-23' AND DATE '2024-03-31', 'fresh', 'stored')
