-- A row is in order exactly when cleaning keeps it and leaves these four columns as they were.
SELECT event_id, event_ts, patient_id, event_type
FROM outreach_outcomes_raw ANTI JOIN {{clean_outcomes}} USING (event_id, event_ts, patient_id, event_type)
