WITH marked AS (
    SELECT *, time > lag(time) OVER (PARTITION BY game_name, uid ORDER BY time)
                     + INTERVAL 30 MINUTES AS opens
    FROM logins
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY game_name, uid ORDER BY time) AS session
    FROM marked
)
SELECT game_name, uid, min(time) AS session_start, max(time) AS session_end, min(day) AS day,
       count(*) AS logins
FROM numbered GROUP BY game_name, uid, session
