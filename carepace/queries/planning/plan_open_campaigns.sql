WITH queue AS {{current_queue}},
calendar AS (FROM dim_campaign_week WHERE DATE '2026-10-26' BETWEEN week_start_date AND week_end_date)
FROM {{choices_of_calendar}}
