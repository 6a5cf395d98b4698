WITH outcome_rows AS MATERIALIZED (FROM outreach_outcomes_raw UNION ALL FROM {{land_outcome_files}}),
merged AS MATERIALIZED {{upsert_campaign_weeks}},
answered AS MATERIALIZED (WITH ledger AS {{ledger_after_run}} FROM {{ledger_with_answers}})
FROM (
    WITH outreach_outcomes_raw AS (FROM outcome_rows), dim_campaign_week AS (FROM merged),
    fact_campaign_dispatch AS (FROM answered)
    SELECT 'DAILY' AS report, campaign_id, event_date, NULL::BIGINT AS week_num, * EXCLUDE (campaign_id, event_date)
    FROM {{daily_outcome_report}}
    UNION ALL BY NAME SELECT 'WEEKLY' AS report, * FROM {{weekly_outcome_report}}
    UNION ALL BY NAME SELECT 'SCORECARD' AS report, * FROM {{campaign_scorecard}}
)
