WITH queue AS {{current_queue}}, ledger AS {{rechecked_ledger}}
SELECT patient_id, risk_tier, weighted_priority_score, selected_rank, send_status, suppression_reason,
       added_in IS NULL AS is_backfill
FROM (FROM ledger UNION ALL BY NAME FROM {{refill_of_ledger}})
WHERE campaign_id = 'CAMPAIGN_A' AND week_num = 3
