-- The planned rows of the campaigns that break no halting rule.
SELECT *, 'sms' AS channel, 'reminder' AS message_type
FROM fact_campaign_dispatch
ANTI JOIN {{dq_dispatch_duplicates}} USING (campaign_id)
ANTI JOIN {{dq_weekly_cap}} USING (campaign_id)
ANTI JOIN {{dq_cumulative_cap}} USING (campaign_id)
ANTI JOIN {{dq_dispatch_missing_keys}} USING (campaign_id)
ANTI JOIN {{dq_dispatch_bad_tier}} USING (campaign_id)
WHERE send_status = 'PLANNED'
