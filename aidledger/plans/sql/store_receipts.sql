-- store_receipts
SELECT seq, date, txn_code, sender, type, value, trunc(value)::BIGINT AS amount,
  (sum(trunc(value)::BIGINT) OVER (ORDER BY date, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_total
FROM (SELECT * FROM (SELECT seq, txn_code, date, sender, CASE WHEN recipient IN ('papadale', 'Papadale', 'Papdale Store', 'Papdale Stores', 'Papdale store', 'Papdale stores', 'papdale Store', 'papdale Stores', 'papdale store', 'papdale stores') THEN 'Papdale' ELSE recipient END AS recipient, type, value FROM ledger)
  QUALIFY row_number() OVER (PARTITION BY txn_code ORDER BY seq) = 1)
WHERE recipient = 'Papdale' AND value IS NOT NULL AND date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
