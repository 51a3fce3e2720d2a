WITH members AS (
    SELECT *, DATE '2024-03-01' AS since FROM users
    UNION ALL
    SELECT game_name, os, uid, min(day), min(day)
    FROM registrations r
    ANTI JOIN users u
        ON r.game_name = u.game_name AND r.uid = u.uid AND r.os IS NOT DISTINCT FROM u.os
    WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
    GROUP BY ALL
)
SELECT unnest(generate_series(since, DATE '2024-03-07', INTERVAL 1 DAY))::DATE AS dtstatdate,
       reg_date, game_name, os, uid
FROM members
