SELECT count(*) AS total_patients, count(*) FILTER (is_eligible) AS eligible_patients,
       count(*) FILTER (NOT consent_sms) AS ineligible_no_consent, count(*) FILTER (do_not_contact) AS ineligible_dnc,
       count(*) FILTER (NOT is_valid_phone) AS ineligible_bad_phone,
       count(*) FILTER (has_opted_out) AS ineligible_opted_out,
       count(*) FILTER (already_scheduled) AS ineligible_already_scheduled
FROM {{patient_universe}}
