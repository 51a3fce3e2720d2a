WITH winners AS (
    SELECT response_id, ad_name, report_day::VARCHAR AS date_start FROM good_responses
    QUALIFY row_number() OVER (PARTITION BY ad_name, report_day
                               ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM ad_insights ANTI JOIN winners USING (ad_name, date_start)
UNION ALL BY NAME
SELECT ad_name, report_day::VARCHAR AS date_start, unnest(json_transform(record, '{
    "campaign_name": "VARCHAR", "adset_name": "VARCHAR", "age": "VARCHAR", "gender": "VARCHAR",
    "date_stop": "VARCHAR", "spend": "VARCHAR", "impressions": "VARCHAR", "reach": "VARCHAR",
    "clicks": "VARCHAR", "actions": [{"action_type": "VARCHAR", "1d_click": "VARCHAR",
                                      "1d_view": "VARCHAR", "skan_click": "VARCHAR"}]}'))
FROM response_records SEMI JOIN winners USING (response_id)
-- becomes ad_insights
SELECT imp_date, campaign_name, adset_name, os, age, gender, date_start, date_stop,
       spend, impressions, reach, clicks, "install"
FROM valued_staging
WHERE side = if(day IN (SELECT report_day FROM good_responses), 'fresh', 'stored')
-- becomes ads_staging
SELECT * FROM cost_facts
