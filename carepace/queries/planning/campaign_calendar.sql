WITH pool AS (SELECT eligible_patients AS size, unnest(range(1, 6)) AS week_num FROM {{eligibility_funnel}})
SELECT 'CAMPAIGN_A' AS campaign_id, week_num, DATE '2026-10-05' + 7 * (week_num::INT - 1) AS week_start_date,
       week_start_date + 6 AS week_end_date, week_num / 5 AS cumulative_target_pct,
       size * week_num // 5 AS cumulative_target_count,
       cumulative_target_count - size * (week_num - 1) // 5 AS weekly_target_count
FROM pool
