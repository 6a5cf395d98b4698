SELECT patient_id, consent_sms, phone_e164
FROM patient_api_intake
WHERE consent_sms AND (phone_e164 SIMILAR TO '\+[1-9][0-9]{7,14}') IS NOT TRUE
