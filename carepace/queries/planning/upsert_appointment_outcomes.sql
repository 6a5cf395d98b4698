WITH fresh AS {{appointment_events}}
FROM fresh
UNION ALL
FROM fact_appointment_outcome ANTI JOIN fresh USING (outcome_id)
