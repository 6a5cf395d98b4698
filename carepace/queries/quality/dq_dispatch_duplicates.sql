SELECT campaign_id, week_num, patient_id, count(*) AS dup_count
FROM fact_campaign_dispatch GROUP BY ALL HAVING dup_count > 1
