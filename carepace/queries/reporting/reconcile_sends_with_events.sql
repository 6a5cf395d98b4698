SELECT campaign_id, patient_id, coalesce(recorded, 0) AS ledger_sent, coalesce(reported, 0) AS event_sent,
       CASE WHEN reported IS NULL THEN 'NO_EVENT' WHEN recorded IS NULL THEN 'NOT_IN_LEDGER' ELSE 'COUNT_DIFFERS' END
           AS mismatch
FROM (SELECT campaign_id, patient_id, count(*) AS recorded
      FROM fact_campaign_dispatch WHERE send_status = 'SENT' GROUP BY ALL)
FULL JOIN (SELECT campaign_id, patient_id, count(*) AS reported
           FROM {{curate_outcomes}} WHERE event_type = 'SENT' GROUP BY ALL)
    USING (campaign_id, patient_id)
WHERE campaign_id IS NOT NULL AND patient_id IS NOT NULL AND recorded IS DISTINCT FROM reported
