WITH loaded_intake AS MATERIALIZED (FROM patient_api_intake UNION ALL FROM {{land_intake_files}}),
loaded_outcomes AS (FROM outreach_outcomes_raw UNION ALL FROM {{land_outcome_files}}),
payloads AS (
    SELECT DISTINCT payload_json, payload_json AS patient_id, 0 AS intake_ts, 0 AS _ingested_at FROM loaded_intake
), invalid AS MATERIALIZED (
    WITH patient_api_intake AS (FROM payloads)
    SELECT patient_id AS payload_json FROM {{validate_intake_payloads}} WHERE verdict IN ('MALFORMED', 'INCOMPLETE')
), intake_rows AS MATERIALIZED (FROM loaded_intake ANTI JOIN invalid USING (payload_json)),
vip_rows AS (FROM vip_arrivals UNION ALL FROM {{land_vip_files}}),
outcome_rows AS MATERIALIZED (
    WITH outreach_outcomes_raw AS (FROM loaded_outcomes) FROM {{reconcile_late_outcomes}} WHERE NOT too_late
), doubted AS (
    SELECT patient_id FROM (FROM loaded_intake SEMI JOIN invalid USING (payload_json)) bad
    WHERE intake_ts >= (SELECT max(intake_ts) FROM intake_rows WHERE patient_id = bad.patient_id)
), universe AS MATERIALIZED (
    SELECT * REPLACE (is_eligible AND patient_id NOT IN (FROM doubted) AS is_eligible),
           TIMESTAMPTZ '2026-10-21 08:00:00Z' AS scored_ts
    FROM {{universe_of_feeds}}
), scores AS {{scores_of_universe}}, queue AS {{queue_of_scores}},
rechecked AS MATERIALIZED (WITH ledger AS (FROM fact_campaign_dispatch) FROM {{ledger_after_recheck}}),
waiting AS (
    WITH ledger AS (FROM rechecked)
    SELECT *, row_number() OVER (PARTITION BY risk_tier ORDER BY turn) AS turn_in_tier FROM {{waiting_for_week}}
), chosen AS (
    FROM waiting
    QUALIFY row_number() OVER (ORDER BY risk_tier = 'HIGH' AND turn_in_tier <= ceil(slots / 4) DESC, turn) <= slots
), extended AS MATERIALIZED (
    FROM rechecked UNION ALL BY NAME
    SELECT * REPLACE (selected_rank - turn + row_number() OVER (ORDER BY turn) AS selected_rank),
           turn > slots AS by_floor, 'new' AS dispatch_id
    FROM chosen
), cleared AS (WITH fact_campaign_dispatch AS (FROM extended) FROM {{cleared_dispatches}})
SELECT patient_id, risk_tier, weighted_priority_score, selected_rank, send_status, suppression_reason, by_floor,
       (send_status = 'PLANNED' AND EXISTS (FROM cleared WHERE campaign_id = 'CAMPAIGN_A')) IS TRUE AS released,
       (SELECT count(*) FROM outcome_rows WHERE patient_id = extended.patient_id) AS event_count
FROM extended
WHERE campaign_id = 'CAMPAIGN_A' AND week_num = 3
