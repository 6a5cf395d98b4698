WITH queue AS {{current_queue}}
FROM {{ledger_after_planning}}
