WITH flat AS (
    SELECT *, list_filter(json_extract(record, '$.actions[*]'),
                          lambda a: contains(a ->> 'action_type', 'mobile_app_install'))[1] AS hit
    FROM response_records
)
SELECT response_id, position, ad_name, report_day,
       record ->> 'campaign_name' AS campaign_name, record ->> 'adset_name' AS adset_name,
       record ->> 'age' AS age, record ->> 'gender' AS gender,
       record ->> 'date_start' AS date_start, record ->> 'date_stop' AS date_stop,
       record ->> 'spend' AS spend, record ->> 'impressions' AS impressions,
       record ->> 'reach' AS reach, record ->> 'clicks' AS clicks,
       record ->> 'attribution_setting' AS attribution_setting, action_count,
       hit ->> '$."1d_click"' AS install_click, hit ->> '$."1d_view"' AS install_view,
       hit ->> 'skan_click' AS install_skan
FROM flat
