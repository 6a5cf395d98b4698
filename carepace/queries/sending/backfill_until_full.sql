-- Each refill calls up as many patients as the one before it lost.
WITH RECURSIVE queue AS {{current_queue}},
listed AS (SELECT patient_id, true AS is_listed, min(suppression_reason) AS reason
           FROM late_suppressions GROUP BY patient_id),
marked AS (
    SELECT *, campaign_id = 'CAMPAIGN_A' AND week_num = 3 AND send_status = 'PLANNED' AS is_due
    FROM fact_campaign_dispatch LEFT JOIN listed USING (patient_id)
), ledger AS (
    SELECT * REPLACE (if(is_due, if(is_listed, 'SUPPRESSED', 'SENT'), send_status) AS send_status,
                      if(is_due, reason, suppression_reason) AS suppression_reason)
    FROM marked
), waiting AS MATERIALIZED (FROM {{waiting_for_week}} LEFT JOIN listed USING (patient_id)),
refills(refill, first_turn, last_turn) AS (
    SELECT 1::BIGINT, 1::BIGINT, max(slots) FROM waiting
    UNION ALL
    SELECT refill + 1, last_turn + 1, last_turn + count(*)
    FROM refills JOIN waiting ON turn BETWEEN first_turn AND last_turn AND is_listed
    GROUP BY refill, last_turn
)
SELECT patient_id, risk_tier, weighted_priority_score, selected_rank, send_status, suppression_reason, 0 AS round_added
FROM ledger
WHERE campaign_id = 'CAMPAIGN_A' AND week_num = 3
UNION ALL
SELECT patient_id, risk_tier, weighted_priority_score, selected_rank, if(is_listed, 'SUPPRESSED', 'SENT'), reason,
       refill
FROM waiting JOIN refills ON turn BETWEEN first_turn AND last_turn
