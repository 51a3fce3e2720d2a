WITH r AS (SELECT *, count(*) AS copies FROM user_registry GROUP BY ALL),
a AS (SELECT * EXCLUDE (bitmap), count(*) AS copies FROM user_activity GROUP BY ALL)
SELECT coalesce(r.dtstatdate, a.dtstatdate) AS dtstatdate,
       coalesce(r.game_name, a.game_name) AS game_name,
       coalesce(sum(r.copies), 0)::BIGINT AS registry_rows,
       coalesce(sum(a.copies), 0)::BIGINT AS activity_rows,
       count(r.copies + a.copies) AS in_both,
       count(*) FILTER (a.copies IS NULL) AS registry_only,
       count(*) FILTER (r.copies IS NULL) AS activity_only,
       count(*) FILTER (r.copies <> a.copies) AS copies_differ,
       coalesce(sum(r.copies - 1), 0)::BIGINT AS surplus_rows,
       coalesce(sum(r.copies) FILTER (r.uid IS NULL OR r.os IS NULL), 0)::BIGINT AS null_key_rows
FROM r
FULL JOIN a ON r.dtstatdate = a.dtstatdate AND r.game_name = a.game_name
    AND r.reg_date = a.reg_date AND r.os IS NOT DISTINCT FROM a.os
    AND r.uid IS NOT DISTINCT FROM a.uid
GROUP BY ALL
