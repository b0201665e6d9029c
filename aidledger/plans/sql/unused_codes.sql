-- unused_codes
SELECT seq, txn_code, recipient, value FROM allocation_requests WHERE txn_code IS NULL OR txn_code NOT IN (SELECT txn_code FROM ledger WHERE txn_code IS NOT NULL)
