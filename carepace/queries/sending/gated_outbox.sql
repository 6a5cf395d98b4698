SELECT dispatch_id, campaign_id, week_num, patient_id, channel, message_type
FROM {{cleared_dispatches}} JOIN dim_campaign_week USING (campaign_id, week_num)
WHERE DATE '2026-10-21' BETWEEN week_start_date AND week_end_date
