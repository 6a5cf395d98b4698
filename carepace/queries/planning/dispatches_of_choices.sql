-- The enclosing statement's relation choices, which carries a dispatch_ts, as planned rows for its relation ledger.
SELECT md5(concat_ws(':', length(campaign_id), campaign_id, week_num, epoch_us(dispatch_ts),
           (SELECT count(*) FROM ledger WHERE campaign_id = c.campaign_id AND week_num = c.week_num), patient_id))
           AS dispatch_id,
       campaign_id, week_num, dispatch_ts, patient_id, risk_tier, weighted_priority_score, selected_rank,
       'PLANNED' AS send_status, NULL::VARCHAR AS suppression_reason
FROM choices c
