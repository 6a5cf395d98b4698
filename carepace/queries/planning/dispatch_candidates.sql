WITH ledger AS (FROM fact_campaign_dispatch), queue AS {{current_queue}},
calendar AS (FROM dim_campaign_week WHERE campaign_id = 'CAMPAIGN_A' AND week_num = 4),
choices AS (SELECT *, TIMESTAMPTZ '2026-10-21 08:00:00Z' AS dispatch_ts FROM {{choices_of_calendar}})
FROM {{dispatches_of_choices}}
