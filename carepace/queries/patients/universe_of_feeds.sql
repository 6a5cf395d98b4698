-- The universe of the enclosing statement's relations intake_rows, vip_rows and outcome_rows.
WITH patient_api_intake AS (FROM intake_rows), vip_arrivals AS (FROM vip_rows),
outreach_outcomes_raw AS (FROM outcome_rows)
FROM {{patient_universe}}
