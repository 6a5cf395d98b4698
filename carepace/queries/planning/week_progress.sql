WITH counted AS (
    SELECT campaign_id, week_num, weekly_target_count, cumulative_target_count,
           count(*) FILTER (send_status = 'PLANNED') AS planned_sends,
           count(*) FILTER (send_status = 'SENT') AS sent_count,
           count(*) FILTER (send_status = 'FAILED') AS failed_count,
           count(*) FILTER (send_status = 'SUPPRESSED') AS suppressed_count,
           count(*) FILTER (send_status = 'DISPLACED') AS displaced_count
    FROM dim_campaign_week LEFT JOIN fact_campaign_dispatch USING (campaign_id, week_num)
    GROUP BY ALL
), running AS (
    SELECT *, weekly_target_count - planned_sends - sent_count AS weekly_room,
           sum(planned_sends + sent_count) OVER (PARTITION BY campaign_id ORDER BY week_num)::BIGINT
               AS cumulative_reserved
    FROM counted
)
SELECT * EXCLUDE (weekly_target_count, cumulative_target_count, weekly_room),
       least(weekly_room, cumulative_target_count - cumulative_reserved) AS remaining_capacity,
       if(remaining_capacity < weekly_room, 'CUMULATIVE', 'WEEKLY') AS capacity_rule
FROM running
