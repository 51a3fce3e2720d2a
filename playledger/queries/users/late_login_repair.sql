WITH patched AS (
    SELECT *, [n FOR n IN range(length(bitmap))
               IF sound AND bitmap[n + 1] = '0' AND list_contains(days, reg_date + n::INT)]
              AS gained
    FROM checked_activity LEFT JOIN login_days USING (game_name, uid)
)
SELECT dtstatdate, reg_date, game_name, os, uid,
       if(len(gained) > 0,
          array_to_string([if(list_contains(gained, n), '1', bitmap[n + 1])
                           FOR n IN range(length(bitmap))], ''),
          bitmap) AS bitmap,
       coalesce(len(gained), 0)::INT AS bits_set
FROM patched
