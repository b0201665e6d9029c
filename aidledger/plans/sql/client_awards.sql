-- client_awards
SELECT seq, date, txn_code, value, recipient, type, delivery_method, postcode FROM (SELECT * FROM ledger WHERE recipient IS NULL OR recipient NOT IN ('Papdale', 'Charis'))
