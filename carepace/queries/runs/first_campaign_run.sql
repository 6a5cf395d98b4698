WITH universe AS (SELECT *, TIMESTAMPTZ '2026-10-05 08:00:00Z' AS scored_ts FROM {{patient_universe}}),
scores AS {{scores_of_universe}},
ledger AS (FROM fact_campaign_dispatch WHERE false),
choices AS (
    SELECT *, 'CAMPAIGN_A' AS campaign_id, 1::BIGINT AS week_num, TIMESTAMPTZ '2026-10-05 08:00:00Z' AS dispatch_ts,
           place AS selected_rank
    FROM {{queue_of_scores}}
    WHERE place <= 200
)
FROM {{dispatches_of_choices}}
