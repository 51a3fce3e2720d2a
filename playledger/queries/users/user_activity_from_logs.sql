SELECT DATE '2024-03-31' AS dtstatdate, reg_date, game_name, os, uid,
       array_to_string([if(n = 0 OR list_contains(days, reg_date + n::INT), '1', '0')
                        FOR n IN generate_series(0, DATE '2024-03-31' - reg_date)], '') AS bitmap
FROM (
    SELECT game_name, os, uid, min(day) AS reg_date
    FROM registrations WHERE day <= DATE '2024-03-31' GROUP BY ALL
)
LEFT JOIN login_days USING (game_name, uid)
