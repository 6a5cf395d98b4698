WITH sightings(patient_id, seen_ts, loaded_ts) AS (
    SELECT patient_id, intake_ts, _ingested_at FROM patient_api_intake
    UNION ALL SELECT patient_id, arrival_ts, _ingested_at FROM vip_arrivals
)
FROM {{patient_universe}}
JOIN (
    SELECT patient_id, min(loaded_ts) > TIMESTAMPTZ '2026-10-19 08:00:00Z' AS is_new
    FROM sightings WHERE seen_ts IS NOT NULL GROUP BY patient_id
) USING (patient_id)
