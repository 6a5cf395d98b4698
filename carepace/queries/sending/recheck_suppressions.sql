WITH ledger AS (FROM fact_campaign_dispatch WHERE send_status = 'PLANNED'), universe AS {{patient_universe}}
FROM {{ledger_after_recheck}}
