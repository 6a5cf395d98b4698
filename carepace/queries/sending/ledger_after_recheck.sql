-- The enclosing statement's ledger, with the planned rows checked against its relation universe.
SELECT d.* REPLACE (
    if(send_status = 'PLANNED' AND is_eligible IS NOT TRUE, 'SUPPRESSED', send_status) AS send_status,
    CASE WHEN is_eligible OR send_status IS DISTINCT FROM 'PLANNED' THEN suppression_reason
         WHEN u.patient_id IS NULL THEN 'INELIGIBLE'
         WHEN has_opted_out THEN 'OPT_OUT_RECEIVED_PRE_SEND'
         WHEN already_scheduled THEN 'ALREADY_SCHEDULED'
         WHEN do_not_contact THEN 'DO_NOT_CONTACT'
         WHEN consent_sms IS NOT TRUE THEN 'NO_CONSENT'
         WHEN NOT is_valid_phone THEN 'INVALID_PHONE'
         ELSE 'INELIGIBLE' END AS suppression_reason)
FROM ledger d LEFT JOIN universe u ON d.patient_id = u.patient_id
