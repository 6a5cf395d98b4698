WITH checked AS (SELECT campaign_id, week_num, patient_id, dispatch_id FROM fact_campaign_dispatch)
FROM checked
EXCEPT ALL
FROM checked WHERE COLUMNS(*) IS NOT NULL
