WITH calendar AS (FROM dim_campaign_week), ledger AS (FROM fact_campaign_dispatch)
FROM {{pacing_of_ledger}}
