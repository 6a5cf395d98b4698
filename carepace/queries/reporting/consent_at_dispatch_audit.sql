WITH messages AS (
    SELECT *, row_number() OVER () AS message
    FROM fact_campaign_dispatch WHERE send_status = 'SENT' AND patient_id IS NOT NULL
), judged AS (
    SELECT DISTINCT ON (message) dispatch_id, campaign_id, m.patient_id, dispatch_ts,
           CASE WHEN EXISTS (FROM {{curate_outcomes}}
                             WHERE patient_id = m.patient_id AND event_type = 'OPT_OUT' AND event_ts <= m.dispatch_ts)
                    THEN 'OPTED_OUT'
                WHEN intake_ts IS NULL THEN 'NO_INTAKE'
                WHEN do_not_contact IS NOT FALSE THEN 'DO_NOT_CONTACT'
                WHEN consent_sms IS NOT TRUE THEN 'NO_CONSENT'
                WHEN (phone_e164 SIMILAR TO '\+[1-9][0-9]{7,14}') IS NOT TRUE THEN 'INVALID_PHONE' END AS finding
    FROM messages m LEFT JOIN patient_api_intake i ON m.patient_id = i.patient_id AND intake_ts <= dispatch_ts
    ORDER BY message, intake_ts DESC, _ingested_at DESC, upper(i.risk_tier),
             if(isnan(risk_score_raw), NULL, risk_score_raw),
             consent_sms, do_not_contact, phone_e164
)
FROM judged WHERE finding IS NOT NULL
