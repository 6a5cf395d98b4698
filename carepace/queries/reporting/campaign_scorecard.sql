WITH counted AS (
    SELECT campaign_id, target_count,
           count(DISTINCT patient_id) FILTER (send_status = 'SENT') AS patients_sent,
           count(DISTINCT patient_id) FILTER (send_status = 'DISPLACED') AS patients_displaced,
           count(DISTINCT patient_id) FILTER (send_status = 'SENT' AND event_type = 'SCHEDULED') AS patients_booked,
           count(DISTINCT patient_id) FILTER (send_status = 'SENT' AND event_type = 'OPT_OUT') AS patients_opted_out
    FROM (SELECT campaign_id, arg_max(cumulative_target_count, week_num) AS target_count
          FROM dim_campaign_week GROUP BY ALL)
    LEFT JOIN fact_campaign_dispatch USING (campaign_id)
    LEFT JOIN (SELECT DISTINCT campaign_id, patient_id, event_type FROM {{curate_outcomes}})
        USING (campaign_id, patient_id)
    GROUP BY ALL
)
SELECT *, patients_sent / nullif(target_count, 0) AS attainment,
       patients_booked / nullif(patients_sent, 0) AS booking_rate
FROM counted
