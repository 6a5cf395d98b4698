-- Halves are judged on the score's shortest decimal form, as a reader would see it.
SELECT patient_id, risk_tier,
       coalesce(round(try_cast(weighted_priority_score::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE,
                weighted_priority_score) AS weighted_priority_score,
       place AS selected_rank
FROM {{current_queue}}
