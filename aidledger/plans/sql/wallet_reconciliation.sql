-- wallet_reconciliation
WITH b AS (SELECT * FROM (SELECT urn, 'Electricity' AS type, electricity AS balance FROM (SELECT seq AS wallet_seq, * FROM wallets QUALIFY row_number() OVER (PARTITION BY urn ORDER BY seq) = 1) UNION ALL SELECT urn, 'Food', food FROM (SELECT seq AS wallet_seq, * FROM wallets QUALIFY row_number() OVER (PARTITION BY urn ORDER BY seq) = 1) UNION ALL SELECT urn, 'Cash', cash FROM (SELECT seq AS wallet_seq, * FROM wallets QUALIFY row_number() OVER (PARTITION BY urn ORDER BY seq) = 1)) WHERE balance IS NOT NULL),
f AS (SELECT party, type, sum(v) AS net FROM (SELECT recipient AS party, type, value AS v FROM ledger UNION ALL SELECT sender, type, -value FROM ledger) WHERE party IS NOT NULL GROUP BY party, type)
SELECT b.urn, b.type, b.balance AS wallet_balance, coalesce(f.net, 0)::DECIMAL(38,2) AS ledger_net, (b.balance - coalesce(f.net, 0))::DECIMAL(38,2) AS difference
FROM b LEFT JOIN f ON f.party = b.urn AND f.type = b.type
