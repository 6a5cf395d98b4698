WITH queue AS MATERIALIZED {{current_queue}},
stage_1 AS MATERIALIZED {{rechecked_ledger}},
stage_2 AS MATERIALIZED (WITH ledger AS (FROM stage_1) FROM {{ledger_with_vips}}),
stage_3 AS MATERIALIZED (
    WITH ledger AS (FROM stage_2) FROM ledger UNION ALL BY NAME SELECT *, 3 AS added_in FROM {{refill_of_ledger}}
),
stage_4 AS MATERIALIZED (WITH ledger AS (FROM stage_3) FROM {{ledger_with_answers}}),
stage_5 AS MATERIALIZED (
    WITH ledger AS (FROM stage_4) FROM ledger UNION ALL BY NAME SELECT *, 5 AS added_in FROM {{refill_of_ledger}}
)
SELECT patient_id, risk_tier, weighted_priority_score, selected_rank, send_status, suppression_reason,
       added_in AS added_in_stage
FROM stage_5
WHERE campaign_id = 'CAMPAIGN_A' AND week_num = 3
