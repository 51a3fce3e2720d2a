WITH dated AS (
    SELECT *, try_cast(date_start AS DATE) AS day,
           lower(nullif(regexp_extract(campaign_name, '-(\w+)-', 1), '')) AS token
    FROM records WHERE regexp_full_match(date_start, '\d{4}-\d\d-\d\d') AND day IS NOT NULL
),
curve AS (
    SELECT if(token = 'quiblo', 'quibloo', token) AS game_name, days_live,
           count(DISTINCT ad_name) AS ads, sum(impressions_value) AS impressions,
           sum(clicks_value) AS clicks, sum(clicks_value) / nullif(sum(impressions_value), 0) AS ctr
    FROM (SELECT *, (day - min(day) OVER (PARTITION BY ad_name))::INT AS days_live FROM dated)
    GROUP BY ALL
)
SELECT c.*, c.ctr / nullif(opening.ctr, 0) AS relative_ctr
FROM curve c
LEFT JOIN curve opening
    ON opening.game_name IS NOT DISTINCT FROM c.game_name AND opening.days_live = 0
