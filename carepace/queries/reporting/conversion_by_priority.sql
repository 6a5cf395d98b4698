WITH events AS {{curate_outcomes}},
messages AS (
    SELECT risk_tier,
           if(isfinite(weighted_priority_score), floor(weighted_priority_score / 10) * 10, NULL)::BIGINT AS score_band,
           (SELECT list(DISTINCT event_type) FROM events
            WHERE campaign_id = d.campaign_id AND patient_id = d.patient_id AND event_ts >= d.dispatch_ts) AS afterwards
    FROM fact_campaign_dispatch d
    WHERE send_status = 'SENT'
)
SELECT risk_tier, score_band, count(*) AS sent_count,
       count(*) FILTER (list_contains(afterwards, 'SCHEDULED')) AS booked_count,
       count(*) FILTER (list_contains(afterwards, 'OPT_OUT')) AS opted_out_count,
       booked_count / sent_count AS booking_rate
FROM messages
GROUP BY risk_tier, score_band
