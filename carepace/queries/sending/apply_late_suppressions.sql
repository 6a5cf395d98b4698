SELECT dispatch_id, campaign_id, week_num, patient_id, risk_tier, selected_rank,
       if(EXISTS (FROM late_suppressions WHERE patient_id = d.patient_id), 'SUPPRESSED', 'SENT') AS final_status,
       (SELECT min(s.suppression_reason) FROM late_suppressions s WHERE patient_id = d.patient_id) AS suppression_reason
FROM fact_campaign_dispatch d
WHERE send_status = 'PLANNED'
