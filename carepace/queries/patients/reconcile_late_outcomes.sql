SELECT DISTINCT ON (event_id, too_late) *,
       _ingested_at > TIMESTAMPTZ '2026-10-19 08:00:00Z' AND event_ts < TIMESTAMPTZ '2026-10-14 08:00:00Z'
           AND event_type <> 'OPT_OUT' AS too_late
FROM {{clean_outcomes}}
ORDER BY event_id, too_late, _ingested_at DESC, event_ts DESC, patient_id, campaign_id, event_type, event_subtype,
         vendor_status_code, appointment_id, appointment_dt
