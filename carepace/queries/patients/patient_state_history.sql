-- The universe is built once, for stand-in patients: one for each real patient and each moment of their history.
WITH curated AS MATERIALIZED (FROM {{curate_outcomes}} WHERE event_type IN ('OPT_OUT', 'SCHEDULED')),
moments AS MATERIALIZED (
    SELECT *, epoch_us(moment) || ':' || who AS stand_in
    FROM (SELECT patient_id AS who, intake_ts AS moment FROM patient_api_intake
          UNION SELECT patient_id, arrival_ts FROM vip_arrivals UNION SELECT patient_id, event_ts FROM curated)
), intake_rows AS (
    SELECT i.* EXCLUDE (payload_json) REPLACE (stand_in AS patient_id)
    FROM patient_api_intake i JOIN moments ON patient_id = who AND intake_ts <= moment
), vip_rows AS (
    SELECT v.* REPLACE (stand_in AS patient_id)
    FROM vip_arrivals v JOIN moments ON patient_id = who AND arrival_ts <= moment
), outcome_rows AS (
    SELECT e.* REPLACE (stand_in AS patient_id, [stand_in, event_id]::VARCHAR AS event_id)
    FROM curated e JOIN moments ON patient_id = who AND event_ts <= moment
), changes AS (
    SELECT who, moment, risk_tier, is_eligible
    FROM {{universe_of_feeds}} JOIN moments ON patient_id = stand_in
    WINDOW timeline AS (PARTITION BY who ORDER BY moment)
    QUALIFY row_number() OVER timeline = 1 OR risk_tier IS DISTINCT FROM lag(risk_tier) OVER timeline
        OR is_eligible IS DISTINCT FROM lag(is_eligible) OVER timeline
)
SELECT who AS patient_id, moment AS valid_from, lead(moment) OVER (PARTITION BY who ORDER BY moment) AS valid_to,
       risk_tier, is_eligible
FROM changes
