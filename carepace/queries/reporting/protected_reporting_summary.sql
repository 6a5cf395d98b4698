WITH facts(fact_type, campaign_id, happened, patient_id, status) AS (
    SELECT 'DISPATCH', campaign_id, dispatch_ts, patient_id,
           if(send_status IN ('PLANNED', 'SENT', 'FAILED', 'SUPPRESSED', 'DISPLACED'), send_status, 'OTHER')
    FROM fact_campaign_dispatch
    UNION ALL
    SELECT 'APPOINTMENT', campaign_id, event_ts, patient_id,
           if(event_type IN ('SCHEDULED', 'RESCHEDULED', 'CANCELLED'), event_type, 'OTHER')
    FROM {{upsert_appointment_outcomes}}
)
SELECT fact_type, campaign_id, date_trunc('week', timezone('UTC', happened))::DATE AS week_start, status,
       if(count(DISTINCT patient_id) < 11, NULL, count(DISTINCT patient_id)) AS patients, patients IS NULL AS is_masked
FROM facts
GROUP BY fact_type, campaign_id, week_start, status
