SELECT DISTINCT ON (patient_id) patient_id, arrival_ts AS snapshot_ts, upper(risk_tier) AS risk_tier, vip_reason
FROM vip_arrivals
WHERE patient_id IS NOT NULL AND arrival_ts IS NOT NULL
ORDER BY 1, 2 DESC, _ingested_at DESC, 3, 4
