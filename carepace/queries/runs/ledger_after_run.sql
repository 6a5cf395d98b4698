WITH intake_rows AS (FROM patient_api_intake UNION ALL FROM {{land_intake_files}}),
vip_rows AS (FROM vip_arrivals UNION ALL FROM {{land_vip_files}}),
outcome_rows AS (FROM outreach_outcomes_raw UNION ALL FROM {{land_outcome_files}}),
universe AS (SELECT *, TIMESTAMPTZ '2026-10-21 08:00:00Z' AS scored_ts FROM {{universe_of_feeds}}),
scores AS {{scores_of_universe}},
queue AS MATERIALIZED {{queue_of_scores}}
FROM {{ledger_after_planning}}
