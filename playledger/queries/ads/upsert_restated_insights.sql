WITH winners AS (
    SELECT response_id, ad_name, report_day::VARCHAR AS date_start FROM good_responses
    QUALIFY row_number() OVER (PARTITION BY ad_name, report_day
                               ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT ad_name, date_start, campaign_name, adset_name, age, gender, spend, impressions, reach,
       clicks, len(actions)::INT AS action_count, NULL::BIGINT AS response_id
FROM ad_insights ANTI JOIN winners USING (ad_name, date_start)
UNION ALL
SELECT ad_name, report_day::VARCHAR, record ->> 'campaign_name', record ->> 'adset_name',
       record ->> 'age', record ->> 'gender', record ->> 'spend', record ->> 'impressions',
       record ->> 'reach', record ->> 'clicks', action_count, response_id
FROM response_records SEMI JOIN winners USING (response_id)
