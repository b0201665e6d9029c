-- attach_balance
SELECT a.seq, a.recipient, a.type, rb.balance AS recipient_balance, hb.balance AS house_balance, rb.balance IS NOT NULL AS has_wallet
FROM allocation_requests a LEFT JOIN (SELECT urn, 'Electricity' AS type, electricity AS balance FROM (SELECT seq AS wallet_seq, * FROM wallets QUALIFY row_number() OVER (PARTITION BY urn ORDER BY seq) = 1) UNION ALL SELECT urn, 'Food', food FROM (SELECT seq AS wallet_seq, * FROM wallets QUALIFY row_number() OVER (PARTITION BY urn ORDER BY seq) = 1) UNION ALL SELECT urn, 'Cash', cash FROM (SELECT seq AS wallet_seq, * FROM wallets QUALIFY row_number() OVER (PARTITION BY urn ORDER BY seq) = 1)) rb ON rb.urn = a.recipient AND rb.type = a.type
LEFT JOIN (SELECT * FROM (SELECT urn, 'Electricity' AS type, electricity AS balance FROM (SELECT seq AS wallet_seq, * FROM wallets QUALIFY row_number() OVER (PARTITION BY urn ORDER BY seq) = 1) UNION ALL SELECT urn, 'Food', food FROM (SELECT seq AS wallet_seq, * FROM wallets QUALIFY row_number() OVER (PARTITION BY urn ORDER BY seq) = 1) UNION ALL SELECT urn, 'Cash', cash FROM (SELECT seq AS wallet_seq, * FROM wallets QUALIFY row_number() OVER (PARTITION BY urn ORDER BY seq) = 1)) WHERE urn = 'HOUSE') hb ON hb.type = a.type
