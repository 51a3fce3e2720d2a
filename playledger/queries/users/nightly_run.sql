SELECT 'ads_staging' AS table_name,
       (SELECT count(*) FROM staged WHERE imp_date = '2024-03-01') AS day_rows,
       (SELECT count(*) FROM ads_staging WHERE imp_date IS DISTINCT FROM '2024-03-01') AS other_rows
UNION ALL
SELECT 'ads_cost', count(*), 0 FROM staged
WHERE imp_date = '2024-03-01'
  AND regexp_full_match(COLUMNS('^(spend|impressions|reach|clicks|install)$'),
                        '( *[+-]?\d{1,15}(\.\d{1,9})? *)?')
UNION ALL
SELECT 'user_registry',
       (SELECT count(*) FROM next_registry WHERE game_name IN ('moplings', 'quibloo')),
       (SELECT count(*) FROM user_registry WHERE dtstatdate <> DATE '2024-03-01')
UNION ALL
SELECT 'user_activity',
       (SELECT count(*) FROM next_activity WHERE game_name IN ('moplings', 'quibloo')),
       (SELECT count(*) FROM user_activity WHERE dtstatdate <> DATE '2024-03-01')
