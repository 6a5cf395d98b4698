WITH trimmed AS (
    SELECT event_id, event_ts, patient_id, campaign_id,
           nullif(regexp_replace(
               COLUMNS('^(event_type|event_subtype|vendor_status_code|appointment_id)$'),
               '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS "\1",
           appointment_dt, _ingested_at
    FROM outreach_outcomes_raw
)
SELECT * REPLACE (upper(event_type) AS event_type)
FROM trimmed
WHERE COLUMNS(['event_id', 'event_ts', 'patient_id', 'event_type']) IS NOT NULL
