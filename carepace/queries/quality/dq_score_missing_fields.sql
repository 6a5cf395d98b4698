WITH checked AS (SELECT patient_id, risk_tier, risk_tier_rank, weighted_priority_score FROM {{patient_priority_scores}})
FROM checked
EXCEPT ALL
FROM checked WHERE COLUMNS(*) IS NOT NULL
