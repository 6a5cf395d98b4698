SELECT dispatch_id, campaign_id, patient_id, if(bool_or(status_code IN (200, 202)), 'SENT', 'FAILED') AS status,
       count(DISTINCT response_ts) AS attempts, min(response_ts) FILTER (status_code IN (200, 202)) AS accepted_ts
FROM fact_campaign_dispatch JOIN vendor_responses USING (dispatch_id)
GROUP BY dispatch_id, campaign_id, patient_id
