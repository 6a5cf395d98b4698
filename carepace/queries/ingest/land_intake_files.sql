SELECT f[1] AS intake_batch_id, try_cast(f[2] AS TIMESTAMPTZ) AS intake_ts, f[3] AS patient_id, f[4] AS source_system,
       f[5] AS risk_tier, try_cast(f[6] AS DOUBLE) AS risk_score_raw, try_cast(f[7] AS BOOLEAN) AS consent_sms,
       try_cast(f[8] AS BOOLEAN) AS do_not_contact, f[9] AS phone_e164, try_cast(f[10] AS DATE) AS last_pcp_visit_dt,
       try_cast(f[11] AS BIGINT) AS chronic_condition_count, try_cast(f[12] AS BIGINT) AS no_show_count_12m,
       f[13] AS preferred_language,
       NULL::VARCHAR AS payload_json, landed_at AS _ingested_at
FROM {{landed_fields}}
WHERE feed = 'intake' AND is_readable
