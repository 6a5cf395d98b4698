WITH universe AS (SELECT *, TIMESTAMPTZ '2026-10-21 08:00:00Z' AS scored_ts FROM {{patient_universe}})
FROM {{scores_of_universe}}
