SELECT campaign_id, week_num, patient_id, risk_tier, send_status
FROM fact_campaign_dispatch
WHERE send_status IN ('PLANNED', 'SENT') AND (risk_tier IN ('VIP', 'HIGH')) IS NOT TRUE
