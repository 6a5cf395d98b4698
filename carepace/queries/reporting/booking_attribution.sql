SELECT DISTINCT ON (event_id) event_id, e.patient_id, event_ts, dispatch_id, d.campaign_id AS credited_campaign_id,
       (epoch_us(event_ts) - epoch_us(dispatch_ts)) / 3.6e9 AS hours_to_booking
FROM {{curate_outcomes}} e
LEFT JOIN (FROM fact_campaign_dispatch WHERE send_status = 'SENT') d
    ON e.patient_id = d.patient_id AND dispatch_ts <= event_ts
WHERE event_type = 'SCHEDULED'
ORDER BY event_id, dispatch_ts DESC, dispatch_id, d.campaign_id
