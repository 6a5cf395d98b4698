SELECT dispatch_id, count(dispatch_id) AS dup_count, count(DISTINCT patient_id) AS patient_count
FROM fact_campaign_dispatch GROUP BY ALL HAVING dup_count > 1
