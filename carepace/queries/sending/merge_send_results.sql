WITH ledger AS (FROM fact_campaign_dispatch)
FROM {{ledger_with_answers}}
