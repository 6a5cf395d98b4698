SELECT campaign_id, timezone('UTC', event_ts)::DATE AS event_date, is_valid_phone, count(*) AS coded_events,
       count(*) FILTER (vendor_status_code NOT IN ('200', '202')) AS failed_events,
       failed_events / coded_events AS failure_rate
FROM {{curate_outcomes}} LEFT JOIN {{patient_universe}} USING (patient_id)
WHERE vendor_status_code IS NOT NULL
GROUP BY campaign_id, event_date, is_valid_phone
