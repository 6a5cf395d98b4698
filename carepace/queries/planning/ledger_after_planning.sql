-- The ledger once week 3 has been planned, under the revised calendar, from the enclosing statement's relation queue.
WITH ledger AS (FROM fact_campaign_dispatch),
calendar AS (FROM {{upsert_campaign_weeks}} WHERE campaign_id = 'CAMPAIGN_A' AND week_num = 3),
choices AS (SELECT *, TIMESTAMPTZ '2026-10-21 08:00:00Z' AS dispatch_ts FROM {{choices_of_calendar}})
FROM ledger
UNION ALL
FROM {{dispatches_of_choices}} ANTI JOIN ledger USING (campaign_id, week_num, patient_id)
