SELECT DISTINCT campaign_id, week_num, patient_id, selected_rank, replacement_patient_id, replacement_rank
FROM fact_campaign_dispatch vacancy
LEFT JOIN LATERAL (
    SELECT later.patient_id AS replacement_patient_id, later.selected_rank AS replacement_rank
    FROM fact_campaign_dispatch later
    WHERE later.campaign_id = vacancy.campaign_id AND later.week_num = vacancy.week_num
      AND later.selected_rank > vacancy.selected_rank AND later.send_status IN ('PLANNED', 'SENT')
    ORDER BY replacement_rank, replacement_patient_id
    LIMIT 1
) ON true
WHERE send_status = 'SUPPRESSED'
