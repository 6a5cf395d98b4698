WITH snapshot AS {{latest_intake}},
arrival(patient_id, arrival_ts, arrival_tier, vip_reason) AS {{latest_vip_arrival}},
facts AS (
    SELECT patient_id, greatest(snapshot_ts, arrival_ts) AS snapshot_ts,
           if(arrival_ts IS NULL OR snapshot_ts > arrival_ts, coalesce(risk_tier, arrival_tier), 'VIP') AS risk_tier,
           snapshot.* EXCLUDE (patient_id, snapshot_ts, risk_tier),
           arrival_ts IS NOT NULL AS is_vip_arrival, vip_reason,
           (phone_e164 SIMILAR TO '\+[1-9][0-9]{7,14}') IS TRUE AS is_valid_phone,
           DATE '2026-10-21' - coalesce(last_pcp_visit_dt, DATE '1900-01-01') AS days_since_pcp_visit,
           has_opted_out IS TRUE AS has_opted_out, already_scheduled IS TRUE AS already_scheduled
    FROM (SELECT patient_id FROM snapshot UNION SELECT patient_id FROM arrival)
    LEFT JOIN snapshot USING (patient_id)
    LEFT JOIN arrival USING (patient_id)
    LEFT JOIN {{outcome_flags}} USING (patient_id)
)
SELECT *, consent_sms AND NOT do_not_contact AND is_valid_phone AND NOT (has_opted_out OR already_scheduled)
          AND risk_tier IN ('VIP', 'HIGH') AS is_eligible
FROM facts
