WITH cells AS (
    SELECT day, spend_value,
           unnest(['imp_date', 'spend', 'impressions', 'reach', 'clicks', 'install'])
               AS column_name,
           unnest([imp_date, spend, impressions, reach, clicks, "install"]) AS value
    FROM valued_staging WHERE side = 'stored'
)
SELECT column_name, value, count(*) AS staged_rows, sum(spend_value) AS spend
FROM cells
WHERE if(column_name = 'imp_date', day IS NULL,
         NOT regexp_full_match(value, '( *[+-]?\d{1,15}(\.\d{1,9})? *)?'))
GROUP BY ALL
