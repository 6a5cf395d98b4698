WITH findings(rule, severity, violations) AS (
    SELECT 'dq_intake_duplicates', 'warn', count(*) FROM {{dq_intake_duplicates}}
    UNION ALL SELECT 'dq_intake_missing_keys', 'quarantine', count(*) FROM {{dq_intake_missing_keys}}
    UNION ALL SELECT 'dq_consent_without_phone', 'warn', count(*) FROM {{dq_consent_without_phone}}
    UNION ALL SELECT 'dq_vip_duplicates', 'warn', count(*) FROM {{dq_vip_duplicates}}
    UNION ALL SELECT 'dq_outcome_missing_keys', 'quarantine', count(*) FROM {{dq_outcome_missing_keys}}
)
SELECT *, false AS halts FROM findings
