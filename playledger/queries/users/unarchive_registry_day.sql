SELECT dtstatdate, reg_date, game_name, os, uid
FROM user_registry
WHERE dtstatdate = (SELECT min(dtstatdate) FROM user_registry)
