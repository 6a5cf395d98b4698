WITH queue AS {{current_queue}}, ledger AS (FROM fact_campaign_dispatch)
SELECT patient_id, risk_tier, weighted_priority_score, selected_rank, send_status, suppression_reason,
       added_in IS NOT NULL AS is_new
FROM {{ledger_with_vips}}
WHERE campaign_id = 'CAMPAIGN_A' AND week_num = 3
