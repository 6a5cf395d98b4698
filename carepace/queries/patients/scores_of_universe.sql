-- The scores of the enclosing statement's relation universe, at the time in its column scored_ts.
WITH inputs AS (
    SELECT scored_ts, patient_id, risk_tier, is_eligible,
           coalesce(list_position(['VIP', 'HIGH'], risk_tier), 9)::BIGINT AS risk_tier_rank,
           coalesce(risk_score_raw, 0) AS risk_score_raw,
           timezone('UTC', scored_ts)::DATE - coalesce(last_pcp_visit_dt, DATE '1900-01-01') AS days_since_pcp_visit,
           coalesce(chronic_condition_count, 0) AS chronic_condition_count,
           coalesce(no_show_count_12m, 0) AS no_show_count_12m
    FROM universe
)
SELECT *, risk_score_raw * 0.45 + least(days_since_pcp_visit, 365)::DOUBLE * 0.20
          + least(chronic_condition_count, 10)::DOUBLE * 0.20 + least(no_show_count_12m, 8)::DOUBLE * 0.15
          AS weighted_priority_score
FROM inputs
