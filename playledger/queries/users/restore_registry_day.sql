SELECT DATE '2024-02-27' AS dtstatdate, reg_date, game_name, os, uid
FROM user_registry r
WHERE r.dtstatdate = DATE '2024-02-29' AND reg_date <= DATE '2024-02-27'
