-- ledger_view
SELECT seq, txn_code, date, time, sender, recipient, type, value, delivery_method, postcode, admin_cost FROM ledger
