SELECT appointment_id, patient_id, campaign_id, event_type AS status, event_ts AS status_ts, appointment_dt,
       min(event_ts) FILTER (event_type = 'SCHEDULED') OVER (PARTITION BY appointment_id) AS first_booked_ts,
       count(*) FILTER (event_type = 'RESCHEDULED') OVER (PARTITION BY appointment_id) AS reschedule_count
FROM {{upsert_appointment_outcomes}}
WHERE appointment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY event_ts DESC, outcome_id DESC) = 1
