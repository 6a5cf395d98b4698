-- What each week of the enclosing statement's relation calendar would choose from its relation queue.
WITH ledger AS (FROM fact_campaign_dispatch), held AS {{held_patients}}
SELECT campaign_id, week_num, patient_id, risk_tier, weighted_priority_score, selected_rank
FROM {{pacing_of_ledger}} limits
JOIN LATERAL (
    SELECT *, row_number() OVER (ORDER BY place) AS selected_rank
    FROM queue
    WHERE NOT EXISTS (FROM held WHERE held.campaign_id = limits.campaign_id AND held.patient_id = queue.patient_id)
) ON selected_rank <= selection_limit
