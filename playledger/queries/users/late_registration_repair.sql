WITH due AS (
    SELECT dtstatdate, game_name, os, uid, first_day
    FROM (SELECT game_name, os, uid, min(day) AS first_day FROM registrations GROUP BY ALL)
    JOIN (SELECT DISTINCT dtstatdate FROM user_registry) ON first_day <= dtstatdate
)
SELECT coalesce(r.dtstatdate, d.dtstatdate) AS dtstatdate, least(reg_date, first_day) AS reg_date,
       coalesce(r.game_name, d.game_name) AS game_name, coalesce(r.os, d.os) AS os,
       coalesce(r.uid, d.uid) AS uid,
       CASE WHEN r.reg_date IS NULL THEN 'inserted' WHEN first_day < r.reg_date THEN 'updated'
            ELSE 'kept' END AS outcome
FROM user_registry r
FULL JOIN due d ON r.dtstatdate = d.dtstatdate AND r.game_name = d.game_name AND r.uid = d.uid
    AND r.os IS NOT DISTINCT FROM d.os
