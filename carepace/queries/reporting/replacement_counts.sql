SELECT DISTINCT campaign_id, week_num, patient_id, selected_rank, (
    SELECT count(*) FROM fact_campaign_dispatch
    WHERE campaign_id = vacancy.campaign_id AND week_num = vacancy.week_num AND selected_rank > vacancy.selected_rank
      AND send_status IN ('PLANNED', 'SENT')
) AS replacement_count
FROM fact_campaign_dispatch vacancy
WHERE send_status = 'SUPPRESSED'
