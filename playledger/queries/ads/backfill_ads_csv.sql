SELECT * FROM ads_staging
UNION ALL
SELECT * EXCLUDE (export_id) FROM exported WHERE os IS NOT NULL
