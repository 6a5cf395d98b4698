SELECT patient_id, arrival_ts, count(*) AS dup_count FROM vip_arrivals GROUP BY ALL HAVING dup_count > 1
