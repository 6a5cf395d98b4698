WITH weekly AS (
    SELECT w.campaign_id, week_num,
           coalesce(sum(COLUMNS('^(sends|replies|opt_outs|bookings|reschedules|cancellations)$')), 0)::BIGINT AS "\1"
    FROM dim_campaign_week w
    LEFT JOIN {{daily_outcome_report}} d
        ON w.campaign_id = d.campaign_id AND event_date BETWEEN week_start_date AND week_end_date
    GROUP BY w.campaign_id, week_num
)
SELECT *, opt_outs / nullif(sends, 0) AS opt_out_rate, bookings / nullif(sends, 0) AS booking_rate FROM weekly
