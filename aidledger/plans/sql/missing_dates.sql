-- missing_dates
SELECT seq, recipient, value, type, txn_code FROM ledger WHERE date IS NULL
