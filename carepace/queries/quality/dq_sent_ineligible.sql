SELECT campaign_id, week_num, patient_id, send_status
FROM fact_campaign_dispatch ANTI JOIN {{current_queue}} USING (patient_id)
WHERE send_status = 'SENT'
