SELECT ads_staging.* FROM ads_staging ANTI JOIN ad_insights ON imp_date = ad_insights.date_start
UNION ALL
SELECT * FROM staged
UNION ALL
SELECT * EXCLUDE (export_id) FROM exported WHERE os IS NOT NULL
-- becomes ads_staging
SELECT * FROM cost_facts
