SELECT *, spend / nullif(click_installs, 0) AS cpi_click,
       spend / nullif(click_installs + view_installs, 0) AS cpi_click_view,
       spend / nullif(skan_installs, 0) AS cpi_skan
FROM (
    SELECT campaign_name, sum(spend_value) AS spend,
           coalesce(sum(click_count), 0)::BIGINT AS click_installs,
           coalesce(sum(view_count), 0)::BIGINT AS view_installs,
           coalesce(sum(skan_count), 0)::BIGINT AS skan_installs
    FROM records GROUP BY ALL
)
