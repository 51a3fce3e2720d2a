SELECT table_name, dtstatdate, count(*) AS rows_before,
       if(dtstatdate < least(DATE '2024-02-28', max(dtstatdate) OVER (PARTITION BY table_name)),
          0, count(*)) AS rows_after
FROM (SELECT 'user_registry' AS table_name, dtstatdate FROM user_registry
      UNION ALL SELECT 'user_activity', dtstatdate FROM user_activity)
GROUP BY table_name, dtstatdate
