WITH events AS (
    SELECT log_name, game_name, time, data, received_at,
           timezone('Asia/Singapore', time)::DATE AS day,
           payload IS NOT NULL AS readable,
           CASE WHEN json_type(payload, '$.uid') NOT IN ('OBJECT', 'ARRAY')
                THEN json_extract_string(payload, '$.uid') END AS uid,
           CASE json_extract_string(payload, '$.platform')
                WHEN 'android' THEN 'gp' WHEN 'ios' THEN 'ios' END AS os
    FROM (
        SELECT *, CASE WHEN json_valid(data) THEN data END AS payload
        FROM (SELECT 'register' AS log_name, * FROM register_log
              UNION ALL SELECT 'login', * FROM login_log)
    )
),
registrations AS (
    SELECT * FROM events WHERE log_name = 'register' AND uid IS NOT NULL AND time IS NOT NULL
),
logins AS (
    SELECT DISTINCT game_name, uid, time, day
    FROM events WHERE log_name = 'login' AND uid IS NOT NULL AND time IS NOT NULL
),
login_days AS (
    SELECT game_name, uid, list(DISTINCT day) AS days FROM logins GROUP BY ALL
),
users AS (
    SELECT game_name, os, uid, min(reg_date) AS reg_date
    FROM user_registry WHERE dtstatdate = DATE '2024-02-29' AND uid IS NOT NULL GROUP BY ALL
),
checked_activity AS (
    SELECT *, coalesce(regexp_full_match(bitmap, '1[01]*')
                       AND length(bitmap) = dtstatdate - reg_date + 1, false) AS sound
    FROM user_activity
),
players AS (
    SELECT game_name, os, uid, reg_date, bitmap
    FROM checked_activity WHERE dtstatdate = DATE '2024-02-29' AND uid IS NOT NULL AND sound
    QUALIFY row_number() OVER (PARTITION BY game_name, os, uid ORDER BY reg_date, bitmap DESC) = 1
),
player_days AS (
    SELECT *, reg_date + n::INT AS day, bitmap[n + 1] = '1' AS active
    FROM (SELECT *, unnest(range(length(bitmap))) AS n FROM players)
),
next_registry AS (
    SELECT DATE '2024-03-01' AS dtstatdate, coalesce(old.reg_date, new.day) AS reg_date,
           game_name, os, uid
    FROM (SELECT * FROM user_registry WHERE dtstatdate = DATE '2024-02-29') old
    FULL JOIN (SELECT * FROM events WHERE log_name = 'register' AND day = DATE '2024-03-01') new
    USING (game_name, os, uid)
),
next_activity AS (
    SELECT DATE '2024-03-01' AS dtstatdate, reg_date, game_name, os, uid,
           bitmap || if(list_contains(days, DATE '2024-03-01'), '1', '0') AS bitmap
    FROM user_activity LEFT JOIN login_days USING (game_name, uid)
    WHERE dtstatdate = DATE '2024-02-29'
    UNION ALL
    SELECT *, '1' FROM next_registry WHERE reg_date = dtstatdate
),
reports AS (
    SELECT *, list_filter(actions, lambda a: contains(a.action_type, 'mobile_app_install'))[1]
              AS install_action
    FROM ad_insights
),
counted_reports AS (
    SELECT *,
           try_cast(regexp_extract(install_action['1d_click'], '^ *([+-]?\d{1,15}) *$', 1)
                    AS BIGINT) AS click_count,
           try_cast(regexp_extract(install_action['1d_view'], '^ *([+-]?\d{1,15}) *$', 1)
                    AS BIGINT) AS view_count,
           try_cast(regexp_extract(install_action['skan_click'], '^ *([+-]?\d{1,15}) *$', 1)
                    AS BIGINT) AS skan_count,
           coalesce(try_cast(regexp_extract(COLUMNS('^(spend|impressions|clicks)$'),
                    '^ *([+-]?\d{1,15}(\.\d{1,9})?) *$', 1) AS DECIMAL(38, 9)), 0) AS '\1_value'
    FROM reports
),
records AS (
    SELECT DISTINCT * FROM counted_reports
),
pairs AS (
    SELECT r AS report, ad_name, listed.attribution_setting,
           date_start AS imp_date,
           lower(nullif(regexp_extract(campaign_name, '^([\pL\pN_]+)-', 1), '')) AS os,
           CASE WHEN install_action IS NULL THEN ''
                WHEN listed.attribution_setting = '1d_view_1d_click'
                    THEN list_sum([click_count, view_count])::VARCHAR
                WHEN listed.attribution_setting = '1d_click' THEN coalesce(click_count::VARCHAR, '')
                WHEN listed.attribution_setting = 'skan' THEN skan_count::VARCHAR
                ELSE '0' END AS "install"
    FROM counted_reports r JOIN (SELECT DISTINCT * FROM ad_list) listed USING (ad_name)
),
staged AS (
    SELECT DISTINCT coalesce(COLUMNS(*), '')
    FROM (
        SELECT imp_date, report.campaign_name, report.adset_name, os, report.age, report.gender,
               report.date_start, report.date_stop, report.spend, report.impressions, report.reach,
               report.clicks, "install"
        FROM pairs WHERE os IS NOT NULL AND "install" IS NOT NULL
    )
),
valued_staging AS (
    SELECT *,
           CASE WHEN regexp_full_match(imp_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(imp_date AS DATE) END AS day,
           lower(nullif(regexp_extract(campaign_name, '-(\w+)-', 1), '')) AS token,
           coalesce(try_cast(regexp_extract(COLUMNS('^(spend|impressions|reach|clicks|install)$'),
                    '^ *([+-]?\d{1,15}(\.\d{1,9})?) *$', 1) AS DECIMAL(38, 9)), 0) AS '\1_value'
    FROM (SELECT 'stored' AS side, * FROM ads_staging UNION ALL SELECT 'fresh', * FROM staged)
),
cost_facts AS (
    SELECT day AS dtstatdate, campaign_name, if(token = 'quiblo', 'quibloo', token) AS game_name,
           os, age, gender,
           if(impressions IS NULL, NULL, impressions_value) AS impressions,
           if(reach IS NULL, NULL, reach_value) AS reach,
           if(clicks IS NULL, NULL, clicks_value) AS clicks,
           if("install" IS NULL, NULL, install_value) AS "install",
           if(spend IS NULL, NULL, spend_value) AS spend
    FROM valued_staging
    WHERE side = 'stored' AND day IS NOT NULL
      AND regexp_full_match(coalesce(COLUMNS('^(spend|impressions|reach|clicks|install)$'), ''),
                            '( *[+-]?\d{1,15}(\.\d{1,9})? *)?')
),
costs AS (
    SELECT dtstatdate AS day, campaign_name, game_name, os, age, gender,
           coalesce(spend, 0) AS spend, coalesce(impressions, 0) AS impressions,
           coalesce(clicks, 0) AS clicks, coalesce("install", 0) AS installs
    FROM cost_facts
),
export_tables AS (
    SELECT export_id, file_name,
           [[if(starts_with(cell, '"'),
                replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(cell, '^"(?:[^"]|"")*"?', ''),
                cell)
             FOR cell IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,\r\n]*)', 1)]
            FOR line IN regexp_extract_all(
                regexp_replace(content, '^\x{FEFF}', ''),
                '(?:"(?:[^"]|"")*"?)?[^,\r\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\r\n]*)*')
            IF line <> ''] AS lines
    FROM ad_exports
),
complete_exports AS (
    SELECT * FROM export_tables
    WHERE list_has_all(lines[1], ['Ad name', 'Age', 'Gender', 'Reporting starts', 'Reporting ends',
                                  'Amount spent (USD)', 'Impressions', 'Reach',
                                  'Mobile app installs'])
),
exported AS (
    SELECT export_id,
           cells[list_position(header, 'Reporting starts')] AS imp_date,
           cells[list_position(header, 'Ad name')] AS campaign_name,
           campaign_name AS adset_name,
           lower(nullif(regexp_extract(campaign_name, '- ([\pL\pN_]+)', 1), '')) AS os,
           cells[list_position(header, 'Age')] AS age,
           cells[list_position(header, 'Gender')] AS gender,
           imp_date AS date_start,
           cells[list_position(header, 'Reporting ends')] AS date_stop,
           cells[list_position(header, 'Amount spent (USD)')] AS spend,
           cells[list_position(header, 'Impressions')] AS impressions,
           cells[list_position(header, 'Reach')] AS reach,
           '' AS clicks,
           cells[list_position(header, 'Mobile app installs')] AS "install"
    FROM (
        SELECT export_id, header, [if(cell IN ('', 'N/A'), NULL, cell) FOR cell IN line] AS cells
        FROM (SELECT export_id, lines[1] AS header, unnest(lines[2:]) AS line FROM complete_exports)
    )
),
good_responses AS (
    SELECT * FROM (SELECT * REPLACE (if(json_valid(body), body, NULL) AS body) FROM ad_responses)
    WHERE json_type(body, '$.data') = 'ARRAY'
),
response_records AS (
    SELECT *, if(json_type(record, '$.actions') = 'ARRAY',
                 json_array_length(record, '$.actions'), NULL)::INT AS action_count
    FROM (
        SELECT response_id, ad_name, report_day, unnest(elements) AS record,
               (generate_subscripts(elements, 1) - 1)::INT AS position
        FROM (SELECT *, json_extract(body, '$.data[*]') AS elements FROM good_responses)
    )
)
