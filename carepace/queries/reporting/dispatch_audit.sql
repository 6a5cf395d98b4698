WITH counted AS (
    SELECT *, count(*) FILTER (send_status IN ('PLANNED', 'SENT'))
                  OVER (PARTITION BY campaign_id, week_num ORDER BY selected_rank) AS used,
           count(*) FILTER (send_status IN ('PLANNED', 'SENT'))
               OVER (PARTITION BY campaign_id ORDER BY week_num, selected_rank) AS cumulative_capacity_used
    FROM fact_campaign_dispatch JOIN dim_campaign_week USING (campaign_id, week_num)
)
SELECT dispatch_id, campaign_id, week_num, patient_id, selected_rank, send_status, cumulative_capacity_used,
       least(weekly_target_count - used, cumulative_target_count - cumulative_capacity_used)
           AS remaining_capacity_after_selection,
       (selected_rank > weekly_target_count) IS TRUE AS is_backfill_candidate,
       CASE WHEN risk_tier = 'VIP' THEN 'VIP_PRIORITY' WHEN is_backfill_candidate THEN 'BACKFILL' ELSE 'RANKED' END
           AS selection_basis
FROM counted
