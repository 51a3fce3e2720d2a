SELECT game_name, uid, window_start, count(*) AS logins
FROM (SELECT *, to_timestamp((floor(epoch(time) / 1800) - unnest([0, 1])) * 1800) AS window_start
      FROM logins)
GROUP BY ALL HAVING count(*) >= 5
