SELECT DISTINCT ON (patient_id)
       patient_id, intake_ts AS snapshot_ts, upper(risk_tier) AS risk_tier,
       if(isnan(risk_score_raw), NULL, risk_score_raw) AS risk_score_raw, consent_sms, do_not_contact, phone_e164,
       last_pcp_visit_dt, chronic_condition_count, no_show_count_12m, preferred_language
FROM patient_api_intake
WHERE patient_id IS NOT NULL AND intake_ts IS NOT NULL
ORDER BY 1, 2 DESC, _ingested_at DESC, 3, 4, 5, 6, 7, 8, 9, 10, 11
