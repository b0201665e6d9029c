-- dedupe_transactions
SELECT * FROM (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY txn_code ORDER BY seq) = 1)
