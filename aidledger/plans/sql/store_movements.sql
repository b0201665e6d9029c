-- store_movements
SELECT recipient AS store, seq, 'received' AS direction, date, txn_code, type, txn_type, value AS signed_value FROM ledger WHERE recipient IN ('Papdale', 'RGU')
UNION ALL
SELECT sender, seq, 'sent', date, txn_code, type, txn_type, (-value)::DECIMAL(18,2) FROM ledger WHERE sender IN ('Papdale', 'RGU')
