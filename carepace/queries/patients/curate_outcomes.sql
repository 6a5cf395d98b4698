SELECT DISTINCT ON (event_id) *
FROM {{clean_outcomes}}
ORDER BY event_id, _ingested_at DESC, event_ts DESC, patient_id, campaign_id, event_type, event_subtype,
         vendor_status_code, appointment_id, appointment_dt
