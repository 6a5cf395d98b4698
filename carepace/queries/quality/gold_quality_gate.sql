WITH findings(rule, severity, violations) AS (
    SELECT 'dq_dispatch_duplicates', 'halt', count(*) FROM {{dq_dispatch_duplicates}}
    UNION ALL SELECT 'dq_weekly_cap', 'halt', count(*) FROM {{dq_weekly_cap}}
    UNION ALL SELECT 'dq_cumulative_cap', 'halt', count(*) FROM {{dq_cumulative_cap}}
    UNION ALL SELECT 'dq_dispatch_missing_keys', 'halt', count(*) FROM {{dq_dispatch_missing_keys}}
    UNION ALL SELECT 'dq_dispatch_bad_tier', 'halt', count(*) FROM {{dq_dispatch_bad_tier}}
    UNION ALL SELECT 'dq_sent_ineligible', 'warn', count(*) FROM {{dq_sent_ineligible}}
    UNION ALL SELECT 'dq_missing_backfill', 'warn', count(*) FROM {{dq_missing_backfill}}
)
SELECT *, severity = 'halt' AND violations > 0 AS halts FROM findings
