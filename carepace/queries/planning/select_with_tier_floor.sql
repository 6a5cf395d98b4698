WITH scores AS (SELECT *, true AS is_eligible FROM {{available_patients}}),
waiting AS (
    SELECT *, (SELECT selection_limit FROM {{pacing_report}} WHERE campaign_id = 'CAMPAIGN_A' AND week_num = 3)
               AS slots,
           row_number() OVER (PARTITION BY risk_tier ORDER BY place) AS place_in_tier
    FROM {{queue_of_scores}}
), chosen AS (
    FROM waiting
    QUALIFY row_number() OVER (ORDER BY risk_tier = 'HIGH' AND place_in_tier <= ceil(slots / 4) DESC, place) <= slots
)
SELECT 'CAMPAIGN_A' AS campaign_id, 3::BIGINT AS week_num, patient_id, risk_tier, weighted_priority_score,
       row_number() OVER (ORDER BY place) AS selected_rank, place > slots AS by_floor
FROM chosen
