SELECT f[1] AS arrival_batch_id, try_cast(f[2] AS TIMESTAMPTZ) AS arrival_ts, f[3] AS patient_id, f[4] AS risk_tier,
       f[5] AS vip_reason, NULL::VARCHAR AS payload_json, landed_at AS _ingested_at
FROM {{landed_fields}}
WHERE feed = 'vip' AND is_readable
