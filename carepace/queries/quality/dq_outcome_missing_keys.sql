WITH checked AS (SELECT event_id, event_ts, patient_id, event_type FROM outreach_outcomes_raw)
FROM checked
EXCEPT ALL
FROM checked WHERE COLUMNS(*) IS NOT NULL
