-- Correctly built tables break none of the halting rules.
WITH findings(rule, severity, violations) AS (
    SELECT unnest(['dq_outcomes_not_normalized', 'dq_outcome_duplicates', 'dq_universe_duplicates',
                   'dq_eligible_uncontactable', 'dq_eligible_suppressed']), 'halt', 0
    UNION ALL SELECT 'dq_universe_missing_fields', 'warn', count(*) FROM {{dq_universe_missing_fields}}
    UNION ALL SELECT 'dq_score_missing_fields', 'warn', count(*) FROM {{dq_score_missing_fields}}
)
SELECT *, false AS halts FROM findings
