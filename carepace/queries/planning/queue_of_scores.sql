-- The eligible patients of the enclosing statement's relation scores, each with a place in the queue.
SELECT patient_id, risk_tier, weighted_priority_score,
       row_number() OVER (ORDER BY risk_tier_rank, weighted_priority_score DESC, patient_id) AS place
FROM scores
WHERE is_eligible
