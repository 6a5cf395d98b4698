SELECT patient_id,
       CASE WHEN launch.is_eligible IS NOT TRUE THEN 'ENTERED' WHEN today.is_eligible IS NOT TRUE THEN 'LEFT'
            ELSE 'RETIERED' END AS change_type,
       launch.risk_tier AS earlier_tier, today.risk_tier AS current_tier
FROM {{universe_at_launch}} launch FULL JOIN {{patient_universe}} today USING (patient_id)
WHERE if(launch.is_eligible, launch.risk_tier, NULL) IS DISTINCT FROM if(today.is_eligible, today.risk_tier, NULL)
