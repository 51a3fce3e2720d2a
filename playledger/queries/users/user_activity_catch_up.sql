WITH taken AS (
    SELECT game_name, os, uid FROM players
    UNION SELECT game_name, os, uid FROM users
),
members AS (
    SELECT *, DATE '2024-02-29' AS written_through FROM players
    UNION ALL
    SELECT game_name, os, uid, min(day), '1', min(day)
    FROM registrations r
    ANTI JOIN taken t
        ON r.game_name = t.game_name AND r.uid = t.uid AND r.os IS NOT DISTINCT FROM t.os
    WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
    GROUP BY game_name, os, uid
)
SELECT dtstatdate, reg_date, game_name, os, uid,
       concat(bitmap, array_to_string(
           [if(list_contains(days, written_through + n::INT), '1', '0')
            FOR n IN generate_series(1, dtstatdate - written_through)], '')) AS bitmap
FROM (SELECT *, DATE '2024-03-01' + unnest(range(7))::INT AS dtstatdate FROM members)
LEFT JOIN login_days USING (game_name, uid)
WHERE dtstatdate >= written_through
