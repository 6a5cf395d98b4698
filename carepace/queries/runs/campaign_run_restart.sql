WITH intake_rows AS (FROM patient_api_intake UNION ALL FROM {{land_intake_files}}),
vip_rows AS (FROM vip_arrivals UNION ALL FROM {{land_vip_files}}),
outcome_rows AS (FROM outreach_outcomes_raw UNION ALL FROM {{land_outcome_files}}),
curated AS (WITH outreach_outcomes_raw AS (FROM outcome_rows) FROM {{curate_outcomes}}),
appointments AS (WITH outreach_outcomes_raw AS (FROM outcome_rows) FROM {{upsert_appointment_outcomes}}),
universe AS {{universe_of_feeds}},
sizes(table_name, row_count, patient_count) AS (
    SELECT 'patient_api_intake', count(*), count(DISTINCT patient_id) FROM intake_rows
    UNION ALL SELECT 'vip_arrivals', count(*), count(DISTINCT patient_id) FROM vip_rows
    UNION ALL SELECT 'outreach_outcomes_raw', count(*), count(DISTINCT patient_id) FROM outcome_rows
    UNION ALL SELECT 'outreach_outcomes', count(*), count(DISTINCT patient_id) FROM curated
    UNION ALL SELECT 'patient_universe', count(*), count(DISTINCT patient_id) FROM universe
    UNION ALL SELECT 'patient_priority_scored', count(*), count(DISTINCT patient_id) FROM universe
    UNION ALL SELECT 'dim_campaign_week', count(*), 0 FROM {{upsert_campaign_weeks}}
    UNION ALL SELECT 'fact_campaign_dispatch', count(*), count(DISTINCT patient_id) FROM {{ledger_after_run}}
    UNION ALL SELECT 'fact_appointment_outcome', count(*), count(DISTINCT patient_id) FROM appointments
    UNION ALL SELECT 'outbox', count(*), count(DISTINCT patient_id) FROM {{campaign_run}}
)
FROM sizes
