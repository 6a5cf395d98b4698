FROM campaign_week_updates
UNION ALL
FROM dim_campaign_week ANTI JOIN campaign_week_updates USING (campaign_id, week_num)
