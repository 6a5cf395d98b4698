WITH intake_rows AS (FROM patient_api_intake UNION ALL FROM {{land_intake_files}}),
vip_rows AS (FROM vip_arrivals UNION ALL FROM {{land_vip_files}}),
outcome_rows AS (FROM outreach_outcomes_raw UNION ALL FROM {{land_outcome_files}}),
universe AS MATERIALIZED (SELECT *, TIMESTAMPTZ '2026-10-21 08:00:00Z' AS scored_ts FROM {{universe_of_feeds}}),
scores AS {{scores_of_universe}},
listed AS (SELECT patient_id, true AS is_listed, min(suppression_reason) AS reason FROM late_suppressions GROUP BY ALL),
queue AS MATERIALIZED (FROM {{queue_of_scores}} ANTI JOIN listed USING (patient_id)),
answered AS MATERIALIZED {{merge_send_results}},
rechecked AS (WITH ledger AS (FROM answered) FROM {{ledger_after_recheck}}),
ledger AS MATERIALIZED (
    SELECT rechecked.* REPLACE (
        if(is_listed AND send_status = 'PLANNED', 'SUPPRESSED', send_status) AS send_status,
        if(is_listed AND send_status = 'PLANNED', reason, suppression_reason) AS suppression_reason)
    FROM rechecked LEFT JOIN listed ON rechecked.patient_id = listed.patient_id
), calendar AS (
    SELECT DISTINCT ON (campaign_id) * FROM dim_campaign_week
    WHERE DATE '2026-10-21' BETWEEN week_start_date AND week_end_date ORDER BY campaign_id, week_num
), choices AS MATERIALIZED (
    SELECT *, TIMESTAMPTZ '2026-10-21 08:00:00Z' AS dispatch_ts,
           turn + (SELECT coalesce(max(d.selected_rank), 0) FROM ledger d
                   WHERE d.campaign_id = w.campaign_id AND d.week_num = w.week_num) AS selected_rank
    FROM {{pacing_of_ledger}} w JOIN LATERAL (
        SELECT *, row_number() OVER (ORDER BY place) AS turn FROM queue
        WHERE NOT EXISTS (FROM ledger d WHERE d.campaign_id = w.campaign_id AND d.patient_id = queue.patient_id
                          AND (d.week_num = w.week_num OR send_status IN ('PLANNED', 'SENT', 'DISPLACED')))
    ) ON turn <= selection_limit
), refilled AS MATERIALIZED (FROM ledger UNION ALL FROM {{dispatches_of_choices}}),
releases AS (
    SELECT *, false AS is_second FROM {{gated_outbox}}
    UNION ALL SELECT *, true FROM (WITH fact_campaign_dispatch AS (FROM refilled) FROM {{gated_outbox}})
), messages AS (SELECT campaign_id, week_num, patient_id, bool_and(is_second) AS is_new FROM releases GROUP BY ALL)
SELECT dispatch_id, campaign_id, week_num, patient_id, selected_rank,
       CASE send_status WHEN 'SUPPRESSED' THEN 'WITHDRAWN' WHEN 'PLANNED' THEN 'LIVE' ELSE send_status END
           AS message_state,
       if(send_status = 'SUPPRESSED', suppression_reason, NULL) AS suppression_reason, is_new
FROM messages JOIN refilled USING (campaign_id, week_num, patient_id)
