SELECT imp_date AS date_start, ad_name, attribution_setting,
       if(os IS NULL, 'no_os', 'no_window') AS reason, count(*) AS records
FROM pairs WHERE os IS NULL OR "install" IS NULL GROUP BY ALL
