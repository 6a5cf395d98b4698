SELECT DISTINCT campaign_id, patient_id
FROM fact_campaign_dispatch WHERE send_status IN ('PLANNED', 'SENT', 'DISPLACED')
