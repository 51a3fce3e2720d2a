SELECT DATE '2024-02-27' AS dtstatdate, reg_date, game_name, os, uid,
       left(bitmap, length(bitmap) - 2) AS bitmap
FROM checked_activity a
WHERE a.dtstatdate = DATE '2024-02-29' AND sound AND reg_date <= DATE '2024-02-27'
