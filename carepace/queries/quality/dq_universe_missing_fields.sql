WITH checked AS (
    SELECT patient_id, risk_tier, consent_sms, do_not_contact, phone_e164, is_valid_phone FROM {{patient_universe}}
)
FROM checked
EXCEPT ALL
FROM checked WHERE COLUMNS(* EXCLUDE (phone_e164)) IS NOT NULL
