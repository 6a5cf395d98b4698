-- Who could be added to week 3 of the enclosing statement's ledger, from its queue: the row that each would get,
-- their turn, and the week's free slots, which are null if the calendar lacks the week.
WITH calendar AS (FROM dim_campaign_week WHERE campaign_id = 'CAMPAIGN_A' AND week_num = 3),
own AS (FROM ledger WHERE campaign_id = 'CAMPAIGN_A'),
waiting AS (
    SELECT * EXCLUDE (place), row_number() OVER (ORDER BY place) AS turn
    FROM queue
    ANTI JOIN (FROM own WHERE week_num = 3 OR send_status IN ('PLANNED', 'SENT', 'DISPLACED')) USING (patient_id)
)
SELECT *, 'CAMPAIGN_A' AS campaign_id, 3::BIGINT AS week_num, 'PLANNED' AS send_status,
       turn + (SELECT coalesce(max(selected_rank), 0) FROM own WHERE week_num = 3) AS selected_rank,
       (SELECT selection_limit FROM {{pacing_of_ledger}}) AS slots
FROM waiting
