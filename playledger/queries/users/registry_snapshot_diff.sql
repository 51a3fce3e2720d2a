WITH steps AS (
    SELECT dtstatdate, lag(dtstatdate) OVER (ORDER BY dtstatdate) AS previous_day
    FROM (SELECT DISTINCT dtstatdate FROM user_registry)
    QUALIFY previous_day IS NOT NULL
),
entries AS (
    SELECT dtstatdate AS day, game_name, os, uid, min(reg_date) AS reg_date, count(*) AS copies
    FROM user_registry GROUP BY ALL
)
SELECT coalesce(o.dtstatdate, n.dtstatdate) AS dtstatdate,
       coalesce(o.previous_day, n.previous_day) AS previous_day,
       coalesce(o.game_name, n.game_name) AS game_name, coalesce(o.os, n.os) AS os,
       coalesce(o.uid, n.uid) AS uid,
       CASE WHEN o.copies IS NULL THEN 'added' WHEN n.copies IS NULL THEN 'lost'
            WHEN o.reg_date <> n.reg_date THEN 'redated'
            WHEN o.copies <> n.copies THEN 'recounted' END AS change_type,
       o.reg_date AS old_reg_date, n.reg_date AS new_reg_date,
       coalesce(o.copies, 0) AS old_rows, coalesce(n.copies, 0) AS new_rows
FROM (SELECT * FROM entries JOIN steps ON day = previous_day) o
FULL JOIN (SELECT * FROM entries JOIN steps ON day = dtstatdate) n
    ON o.dtstatdate = n.dtstatdate AND o.game_name = n.game_name
    AND o.os IS NOT DISTINCT FROM n.os AND o.uid IS NOT DISTINCT FROM n.uid
WHERE change_type IS NOT NULL
