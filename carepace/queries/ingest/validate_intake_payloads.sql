WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload_json) THEN payload_json END AS doc FROM patient_api_intake
), checked AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN concat_ws(',',
        if(json_type(doc, '$.patient_id') = 'VARCHAR', NULL, 'patient_id'),
        if(json_type(doc, '$.risk_tier') = 'VARCHAR', NULL, 'risk_tier'),
        if(json_type(doc, '$.consent_sms') = 'BOOLEAN', NULL, 'consent_sms'),
        if(json_type(doc, '$.do_not_contact') = 'BOOLEAN', NULL, 'do_not_contact'),
        if(json_type(doc, '$.phone_e164') = 'VARCHAR', NULL, 'phone_e164')) END AS bad
    FROM parsed
)
SELECT patient_id, intake_ts, _ingested_at,
       CASE WHEN payload_json IS NULL THEN 'NO_PAYLOAD' WHEN bad IS NULL THEN 'MALFORMED'
            WHEN bad <> '' THEN 'INCOMPLETE' ELSE 'VALID' END AS verdict,
       nullif(bad, '') AS bad_fields
FROM checked
