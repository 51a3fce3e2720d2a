WITH listed AS (
    SELECT ad_name, count(*) AS listings FROM (SELECT DISTINCT * FROM ad_list) GROUP BY ALL
),
reported AS (
    SELECT ad_name, count(*) AS reports, sum(spend_value) AS spent,
           count(*) FILTER (NOT EXISTS (
               SELECT 1 FROM ad_list l
               WHERE l.ad_name = r.ad_name
                 AND l.attribution_setting IS NOT DISTINCT FROM r.attribution_setting)) AS strays
    FROM records r GROUP BY ALL
)
SELECT ad_name, coalesce(listings, 0) AS settings, coalesce(reports, 0) AS records,
       coalesce(spent, 0) AS spend, coalesce(strays, 0) AS mismatched,
       CASE WHEN listings IS NULL THEN 'unlisted' WHEN reports IS NULL THEN 'idle'
            WHEN listings > 1 THEN 'conflicting' ELSE 'ok' END AS status
FROM listed FULL JOIN reported USING (ad_name)
