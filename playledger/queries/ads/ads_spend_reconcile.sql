WITH paired AS (
    SELECT imp_date AS date_start, report.spend_value AS spend,
           count(DISTINCT "install") FILTER (os IS NOT NULL) AS results
    FROM pairs GROUP BY imp_date, report
),
parts AS (
    SELECT date_start, spend_value AS reported,
           if(ad_name IN (SELECT ad_name FROM ad_list), 0, spend_value) AS unlisted
    FROM records
    UNION ALL BY NAME
    SELECT date_start, if(results = 0, spend, 0) AS rejected,
           spend * greatest(results - 1, 0) AS doubled
    FROM paired
    UNION ALL BY NAME
    SELECT date_start, spend_value AS staged FROM valued_staging WHERE side = 'fresh'
),
sums AS (
    SELECT date_start, coalesce(sum(COLUMNS(* EXCLUDE (date_start))), 0) FROM parts GROUP BY ALL
)
SELECT date_start, reported, unlisted, rejected, doubled,
       reported - unlisted - rejected + doubled - staged AS collapsed, staged
FROM sums
