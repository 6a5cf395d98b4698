WITH extended AS MATERIALIZED {{ledger_after_run}}, merged AS {{upsert_campaign_weeks}}
SELECT dispatch_id, campaign_id, patient_id, selected_rank, channel, message_type
FROM (WITH fact_campaign_dispatch AS (FROM extended), dim_campaign_week AS (FROM merged) FROM {{cleared_dispatches}})
WHERE campaign_id = 'CAMPAIGN_A' AND week_num = 3
