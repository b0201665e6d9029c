-- transactions_on_day
SELECT q.seq AS request_seq, 'sent' AS role, l.seq, l.txn_code, l.date, l.time, l.sender, l.recipient, l.type, l.value, l.delivery_method, l.postcode, l.admin_cost
FROM reversal_requests q JOIN ledger l ON l.sender = q.recipient AND l.date = q.date
UNION ALL
SELECT q.seq, 'received', l.seq, l.txn_code, l.date, l.time, l.sender, l.recipient, l.type, l.value, l.delivery_method, l.postcode, l.admin_cost
FROM reversal_requests q JOIN ledger l ON l.recipient = q.recipient AND l.date = q.date
