WITH latest AS (
    SELECT * EXCLUDE (export_id) FROM exported
    WHERE os IS NOT NULL
      AND regexp_full_match(imp_date, '\d{4}-\d\d-\d\d') AND try_cast(imp_date AS DATE) IS NOT NULL
    QUALIFY export_id = max(export_id) OVER (PARTITION BY imp_date, campaign_name)
)
SELECT * FROM ads_staging ANTI JOIN latest USING (imp_date, campaign_name)
UNION ALL
SELECT * FROM latest
