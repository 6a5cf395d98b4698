SELECT patient_id, intake_ts, source_system, count(*) AS dup_count
FROM patient_api_intake GROUP BY ALL HAVING dup_count > 1
