WITH own AS (FROM fact_campaign_dispatch WHERE campaign_id = 'CAMPAIGN_A'),
curated AS MATERIALIZED {{curate_outcomes}},
line AS (
    SELECT patient_id, row_number() OVER (ORDER BY risk_tier_rank, weighted_priority_score DESC, patient_id) AS place
    FROM {{available_patients}}
), judged AS (
    SELECT patient_id,
           CASE WHEN is_eligible THEN NULL WHEN has_opted_out THEN 'OPT_OUT_RECEIVED_PRE_SEND'
                WHEN already_scheduled THEN 'ALREADY_SCHEDULED' WHEN do_not_contact THEN 'DO_NOT_CONTACT'
                WHEN consent_sms IS NOT TRUE THEN 'NO_CONSENT' WHEN NOT is_valid_phone THEN 'INVALID_PHONE'
                ELSE 'INELIGIBLE' END AS reason
    FROM {{patient_universe}}
)
SELECT patient_id, risk_tier, weighted_priority_score,
       CASE WHEN patient_id IN (SELECT patient_id FROM own WHERE send_status = 'SENT') THEN 'ALREADY_SENT'
            WHEN patient_id IN (SELECT patient_id FROM own WHERE send_status = 'PLANNED') THEN 'ALREADY_PLANNED'
            WHEN patient_id IN (SELECT patient_id FROM own WHERE send_status = 'DISPLACED') THEN 'DISPLACED'
            WHEN is_eligible IS NOT TRUE THEN 'INELIGIBLE'
            WHEN patient_id IN (SELECT patient_id FROM {{dispatch_candidates}}) THEN 'CHOSEN'
            ELSE 'WAITING' END AS decision,
       place AS queue_position, reason AS ineligible_reason,
       (SELECT first(event_id ORDER BY event_ts, event_id) FROM curated e
        WHERE e.patient_id = judged.patient_id AND event_type = CASE reason
            WHEN 'OPT_OUT_RECEIVED_PRE_SEND' THEN 'OPT_OUT' WHEN 'ALREADY_SCHEDULED' THEN 'SCHEDULED' END
       ) AS evidence_event_id
FROM judged JOIN {{patient_priority_scores}} USING (patient_id) LEFT JOIN line USING (patient_id)
