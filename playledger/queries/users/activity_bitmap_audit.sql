WITH checked AS (
    SELECT *, (SELECT list(p.bitmap) FROM user_activity p
               WHERE p.dtstatdate = a.dtstatdate - 1 AND p.reg_date = a.reg_date
                 AND p.game_name = a.game_name AND p.uid = a.uid
                 AND p.os IS NOT DISTINCT FROM a.os) AS earlier
    FROM (SELECT *, count(*) AS copies FROM user_activity GROUP BY ALL) a
),
findings AS (
    SELECT * EXCLUDE (earlier, copies),
           unnest([if(bitmap IS NULL, 'missing', NULL),
                   if(regexp_matches(bitmap, '[^01]'), 'bad_character', NULL),
                   if(left(bitmap, 1) <> '1', 'bad_start', NULL),
                   if(length(bitmap) <> dtstatdate - reg_date + 1, 'bad_length', NULL),
                   if(NOT list_contains(earlier, left(bitmap, -1)), 'history_changed', NULL)])
               AS rule,
           copies
    FROM checked
)
SELECT * FROM findings WHERE rule IS NOT NULL
