WITH stored_days AS (
    SELECT dtstatdate, lead(dtstatdate) OVER (ORDER BY dtstatdate) AS next_day
    FROM (SELECT DISTINCT dtstatdate FROM user_registry)
),
sightings AS (
    SELECT *, lag(next_day) OVER alike IS DISTINCT FROM dtstatdate AS opens
    FROM (SELECT *, count(*) AS copies FROM user_registry GROUP BY ALL)
    JOIN stored_days USING (dtstatdate)
    WINDOW alike AS (PARTITION BY game_name, os, uid, reg_date, copies ORDER BY dtstatdate)
)
SELECT game_name, os, uid, reg_date, valid_from,
       last(next_day ORDER BY dtstatdate) AS valid_to, copies
FROM (
    SELECT *, max(if(opens, dtstatdate, NULL)) OVER (
        PARTITION BY game_name, os, uid, reg_date, copies ORDER BY dtstatdate) AS valid_from
    FROM sightings
)
GROUP BY ALL
