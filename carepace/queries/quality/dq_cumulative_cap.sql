SELECT campaign_id, week_num, cumulative_reserved AS cumulative_reserved_count, cumulative_target_count
FROM {{week_progress}} JOIN dim_campaign_week USING (campaign_id, week_num)
WHERE cumulative_reserved > cumulative_target_count
