SELECT event_id AS outcome_id, campaign_id, patient_id, event_ts, event_type, appointment_id, appointment_dt
FROM {{curate_outcomes}}
WHERE event_type IN ('SCHEDULED', 'RESCHEDULED', 'CANCELLED')
