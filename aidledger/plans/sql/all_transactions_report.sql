-- all_transactions_report
SELECT seq, txn_code, date, time, sender, recipient, type, value, delivery_method, postcode, admin_cost FROM ledger WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-01-01'
