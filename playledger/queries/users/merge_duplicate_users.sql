SELECT 'user_registry' AS table_name, dtstatdate, min(reg_date) AS reg_date, game_name, os, uid,
       NULL::VARCHAR AS bitmap, count(*) AS source_rows
FROM user_registry WHERE uid IS NOT NULL GROUP BY dtstatdate, game_name, os, uid
UNION ALL
SELECT 'user_registry', *, NULL, 1 FROM user_registry WHERE uid IS NULL
UNION ALL
SELECT 'user_activity', * EXCLUDE (sound), 1 FROM checked_activity WHERE uid IS NULL OR NOT sound
UNION ALL
SELECT 'user_activity', dtstatdate, min(day), game_name, os, uid,
       string_agg(played, '' ORDER BY day), max(covering)
FROM (
    SELECT dtstatdate, game_name, os, uid, reg_date + n::INT AS day,
           max(bitmap[n + 1]) AS played, count(*) AS covering
    FROM (SELECT *, unnest(range(length(bitmap))) AS n FROM checked_activity)
    WHERE uid IS NOT NULL AND sound GROUP BY ALL
)
GROUP BY dtstatdate, game_name, os, uid
