SELECT arrival_batch_id, arrival_ts, patient_id, _ingested_at
FROM vip_arrivals
WHERE arrival_batch_id IS NULL OR arrival_ts IS NULL OR patient_id IS NULL
