WITH spent AS (
    SELECT campaign_name, actions,
           sum(spend_value) OVER (PARTITION BY campaign_name) AS campaign_spend
    FROM records
),
counts AS (
    SELECT campaign_name, campaign_spend, a.action_type,
           unnest([a['1d_click'], a['1d_view']]) AS text
    FROM (SELECT *, unnest(actions) AS a FROM spent)
)
SELECT campaign_name, action_type,
       coalesce(sum(try_cast(regexp_extract(text, '^ *([+-]?\d{1,15}) *$', 1) AS BIGINT)),
                0)::BIGINT AS conversions,
       campaign_spend, campaign_spend / nullif(conversions, 0) AS cost_per_action
FROM counts WHERE action_type IS NOT NULL
GROUP BY campaign_name, action_type, campaign_spend
