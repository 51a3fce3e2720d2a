WITH arrivals AS (
    SELECT game_name, day, uid, min(received_at) AS known_at
    FROM events WHERE log_name = 'login' AND uid IS NOT NULL AND time IS NOT NULL GROUP BY ALL
)
SELECT game_name, day, count(*) AS active_users,
       count(*) FILTER (timezone('Asia/Singapore', known_at) >= day + INTERVAL 26 HOURS)
           AS missed_users,
       max(known_at) AS complete_at
FROM arrivals GROUP BY ALL
