SELECT event_id, count(*) AS duplicate_count FROM outreach_outcomes_raw GROUP BY ALL HAVING duplicate_count > 1
