WITH dated AS (
    SELECT 'ads_staging' AS table_name, day FROM valued_staging WHERE side = 'stored'
    UNION ALL SELECT 'user_registry', dtstatdate FROM user_registry
    UNION ALL SELECT 'user_activity', dtstatdate FROM user_activity
),
calendar AS (
    SELECT table_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dated GROUP BY table_name
)
SELECT table_name, day, count(*) AS row_count, if(day IS NULL, 'undated', 'loaded') AS status
FROM dated GROUP BY ALL
UNION ALL
SELECT *, 0, 'gap' FROM calendar ANTI JOIN dated USING (table_name, day)
