SELECT *, 'intake' AS feed FROM {{latest_intake}}
UNION ALL BY NAME
SELECT *, 'vip' AS feed FROM {{latest_vip_arrival}}
