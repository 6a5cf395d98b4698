WITH intake_rows AS (FROM patient_api_intake WHERE _ingested_at <= TIMESTAMPTZ '2026-10-05 08:00:00Z'),
vip_rows AS (FROM vip_arrivals WHERE _ingested_at <= TIMESTAMPTZ '2026-10-05 08:00:00Z'),
outcome_rows AS (FROM outreach_outcomes_raw WHERE _ingested_at <= TIMESTAMPTZ '2026-10-05 08:00:00Z')
FROM {{universe_of_feeds}}
