-- The enclosing statement's ledger after admitting the waiting VIPs, who get added_in 2.
WITH vips AS (FROM {{waiting_for_week}} WHERE risk_tier = 'VIP'),
marked AS (
    SELECT *, (campaign_id = 'CAMPAIGN_A' AND week_num = 3 AND send_status = 'PLANNED'
               AND risk_tier IS DISTINCT FROM 'VIP'
               AND NOT EXISTS (FROM {{patient_universe}} u WHERE u.patient_id = d.patient_id AND u.risk_tier = 'VIP')
              ) IS TRUE AS can_yield
    FROM ledger d
), admitted AS (FROM vips WHERE turn <= slots + (SELECT count(*) FROM marked WHERE can_yield)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY can_yield ORDER BY weighted_priority_score NULLS FIRST,
        patient_id DESC NULLS FIRST, selected_rank DESC NULLS FIRST, risk_tier DESC NULLS FIRST,
        suppression_reason DESC NULLS FIRST, dispatch_ts DESC, dispatch_id DESC NULLS FIRST) AS nth
    FROM marked
)
SELECT * EXCLUDE (can_yield, nth) REPLACE (
    if(can_yield AND nth <= (SELECT count(*)
                             FROM admitted WHERE turn > slots), 'DISPLACED', send_status) AS send_status)
FROM numbered
UNION ALL BY NAME
SELECT * EXCLUDE (turn, slots), 2::BIGINT AS added_in FROM admitted
