-- final_total
SELECT store, count(*)::BIGINT AS n_rows, sum(value)::BIGINT AS final_total FROM (WITH m AS (
  SELECT recipient AS store, seq, 'received' AS direction, 0 AS r, date, txn_code, type, txn_type, trunc(value)::BIGINT AS value FROM ledger WHERE recipient IN ('Papdale', 'RGU')
  UNION ALL
  SELECT sender, seq, 'sent', 1, date, txn_code, type, txn_type, -trunc(value)::BIGINT FROM ledger WHERE sender IN ('Papdale', 'RGU')
)
SELECT store, seq, direction, date, txn_code, type, txn_type, value,
  (sum(value) OVER (PARTITION BY store ORDER BY date, seq, r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_total
FROM m WHERE value IS NOT NULL AND date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31') GROUP BY store
