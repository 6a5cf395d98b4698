SELECT campaign_id, week_num, patient_id, selected_rank, replacement_count, weekly_remaining AS remaining_capacity
FROM {{replacement_counts}} JOIN {{pacing_report}} USING (campaign_id, week_num)
WHERE replacement_count = 0 AND weekly_remaining > 0
