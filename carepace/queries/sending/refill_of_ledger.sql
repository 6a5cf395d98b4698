SELECT * EXCLUDE (turn, slots) FROM {{waiting_for_week}} WHERE turn <= slots
