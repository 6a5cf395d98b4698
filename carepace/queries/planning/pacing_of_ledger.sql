-- The pacing of the enclosing statement's relations calendar and ledger.
WITH reserved AS (FROM ledger WHERE send_status IN ('PLANNED', 'SENT')),
used AS (
    SELECT campaign_id, week_num, weekly_target_count, cumulative_target_count,
           (SELECT count(*) FROM reserved WHERE campaign_id = c.campaign_id) AS cumulative_reserved,
           (SELECT count(*) FROM reserved WHERE campaign_id = c.campaign_id AND week_num = c.week_num) AS week_reserved
    FROM calendar c
)
SELECT *, greatest(weekly_target_count - week_reserved, 0) AS weekly_remaining,
       greatest(cumulative_target_count - cumulative_reserved, 0) AS cumulative_remaining,
       least(weekly_remaining, cumulative_remaining) AS selection_limit
FROM used
