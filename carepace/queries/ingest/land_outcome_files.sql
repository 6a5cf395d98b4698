SELECT f[1] AS event_id, try_cast(f[2] AS TIMESTAMPTZ) AS event_ts, f[3] AS patient_id, f[4] AS campaign_id,
       f[5] AS event_type, f[6] AS event_subtype, f[7] AS vendor_status_code, f[8] AS appointment_id,
       try_cast(f[9] AS TIMESTAMPTZ) AS appointment_dt, NULL::VARCHAR AS event_payload_json, landed_at AS _ingested_at
FROM {{landed_fields}}
WHERE feed = 'outcomes' AND is_readable
