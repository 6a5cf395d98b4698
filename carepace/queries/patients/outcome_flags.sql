SELECT patient_id, bool_or(event_type = 'OPT_OUT') AS has_opted_out,
       bool_or(event_type = 'SCHEDULED') AS already_scheduled
FROM {{curate_outcomes}}
GROUP BY patient_id
