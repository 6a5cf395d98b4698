WITH RECURSIVE calendar AS (
    SELECT *, row_number() OVER (ORDER BY week_num) AS turn
    FROM {{upsert_campaign_weeks}} WHERE campaign_id = 'CAMPAIGN_A'
), slots(turn, week_num, ahead, filled) AS (
    SELECT 0::BIGINT, NULL::BIGINT, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT c.turn, c.week_num, filled,
           filled + greatest(least(weekly_target_count, cumulative_target_count - filled), 0)
    FROM slots JOIN calendar c ON c.turn = slots.turn + 1
)
SELECT 'CAMPAIGN_A' AS campaign_id, week_num, patient_id, risk_tier, weighted_priority_score,
       place - ahead AS selected_rank
FROM {{current_queue}} JOIN slots ON place > ahead AND place <= filled
