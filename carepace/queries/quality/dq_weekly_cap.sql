SELECT campaign_id, week_num, reserved_or_sent, weekly_target_count
FROM {{weekly_reserved}} JOIN dim_campaign_week USING (campaign_id, week_num)
WHERE reserved_or_sent > weekly_target_count
