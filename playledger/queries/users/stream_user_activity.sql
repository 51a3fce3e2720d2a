SELECT game_name, os, uid, reg_date,
       array_to_string([if(bitmap[n + 1] = '1' OR list_contains(days, reg_date + n::INT), '1', '0')
                        FOR n IN generate_series(0, DATE '2024-03-31' - reg_date)], '') AS bitmap
FROM players LEFT JOIN login_days USING (game_name, uid)
