-- The enclosing statement's ledger after the vendor's answers.
SELECT * REPLACE (
    CASE WHEN send_status IS DISTINCT FROM 'PLANNED' THEN send_status
         WHEN dispatch_id IN (SELECT dispatch_id FROM vendor_responses WHERE status_code IN (200, 202)) THEN 'SENT'
         WHEN dispatch_id IN (SELECT dispatch_id FROM vendor_responses) THEN 'FAILED'
         ELSE 'PLANNED' END AS send_status)
FROM ledger
