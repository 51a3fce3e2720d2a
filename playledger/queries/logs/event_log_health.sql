SELECT log_name, game_name, received_day, count(*) AS total_rows,
       count(*) - count(DISTINCT (time, data)) AS repeated_rows,
       count(*) - count(time) AS no_time, count(*) FILTER (NOT readable) AS bad_json,
       count(*) - count(uid) AS no_uid, count(*) - count(os) AS no_os,
       count(*) FILTER (day < received_day) AS late_rows
FROM (SELECT *, timezone('Asia/Singapore', received_at)::DATE AS received_day FROM events)
GROUP BY ALL
