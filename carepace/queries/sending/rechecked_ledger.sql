SELECT *, 0::BIGINT AS added_in FROM {{recheck_suppressions}}
UNION ALL
SELECT *, 0 FROM fact_campaign_dispatch WHERE send_status IS DISTINCT FROM 'PLANNED'
