SELECT campaign_id, week_num, count(*) FILTER (send_status IN ('PLANNED', 'SENT')) AS reserved_or_sent
FROM fact_campaign_dispatch
GROUP BY ALL
