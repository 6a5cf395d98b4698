WITH scores AS {{patient_priority_scores}}
FROM {{queue_of_scores}}
