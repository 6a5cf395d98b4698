WITH stored(feed, event_ts, patient_id, is_loaded) AS (
    SELECT 'intake', intake_ts, patient_id, false FROM patient_api_intake
    UNION ALL SELECT 'intake', intake_ts, patient_id, true FROM {{land_intake_files}}
    UNION ALL SELECT 'vip', arrival_ts, patient_id, false FROM vip_arrivals
    UNION ALL SELECT 'vip', arrival_ts, patient_id, true FROM {{land_vip_files}}
    UNION ALL SELECT 'outcomes', event_ts, patient_id, false FROM outreach_outcomes_raw
    UNION ALL SELECT 'outcomes', event_ts, patient_id, true FROM {{land_outcome_files}}
)
SELECT feed, timezone('UTC', event_ts)::DATE AS event_date, count(*) AS row_count,
       count(*) FILTER (is_loaded) AS loaded_count, count(DISTINCT patient_id) AS patient_count
FROM stored
GROUP BY ALL
