SELECT export_id, file_name,
       if(export_id IN (SELECT export_id FROM complete_exports), 'loaded', 'rejected') AS status,
       coalesce(loaded_rows, 0) AS loaded_rows, coalesce(rejected_rows, 0) AS rejected_rows
FROM ad_exports
LEFT JOIN (
    SELECT export_id, count(os) AS loaded_rows, count(*) - count(os) AS rejected_rows
    FROM exported GROUP BY ALL
) USING (export_id)
