WITH from_exports AS (
    SELECT export_id, campaign_name AS ad_name, date_start,
           sum(coalesce(try_cast(regexp_extract(COLUMNS('^(spend|impressions)$'),
               '^ *([+-]?\d{1,15}(\.\d{1,9})?) *$', 1) AS DECIMAL(38, 9)), 0)) AS 'export_\1'
    FROM exported
    WHERE campaign_name IS NOT NULL AND date_start IN (SELECT date_start FROM ad_insights)
    GROUP BY ALL
),
from_api AS (
    SELECT ad_name, date_start, sum(spend_value) AS api_spend,
           sum(impressions_value) AS api_impressions
    FROM records GROUP BY ALL
)
SELECT *, CASE WHEN api_spend IS NULL THEN 'missing'
               WHEN api_spend = export_spend AND api_impressions = export_impressions THEN 'equal'
               ELSE 'differs' END AS status
FROM from_exports LEFT JOIN from_api USING (ad_name, date_start)
