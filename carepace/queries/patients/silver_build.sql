SELECT patient_id, snapshot_ts, u.risk_tier, u.is_eligible, risk_tier_rank, weighted_priority_score,
       coalesce(events, 0) AS event_count
FROM {{patient_universe}} u
JOIN {{patient_priority_scores}} USING (patient_id)
LEFT JOIN (SELECT patient_id, count(*) AS events FROM {{curate_outcomes}} GROUP BY ALL) USING (patient_id)
