SELECT patient_id, risk_tier, weighted_priority_score, risk_tier_rank
FROM {{patient_priority_scores}} ANTI JOIN (FROM {{held_patients}} WHERE campaign_id = 'CAMPAIGN_A') USING (patient_id)
WHERE is_eligible
