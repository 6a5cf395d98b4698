WITH checked AS (SELECT intake_batch_id, intake_ts, patient_id, source_system FROM patient_api_intake)
FROM checked
EXCEPT ALL
FROM checked WHERE COLUMNS(* EXCLUDE (source_system)) IS NOT NULL
