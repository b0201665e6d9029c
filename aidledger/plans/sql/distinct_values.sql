-- distinct_values
SELECT column_name, value, first_seq, (row_number() OVER (PARTITION BY column_name ORDER BY first_seq))::INTEGER AS position FROM (
  SELECT 'type' AS column_name, type AS value, min(seq) AS first_seq FROM ledger GROUP BY type
  UNION ALL SELECT 'txn_type', txn_type, min(seq) FROM ledger GROUP BY txn_type
  UNION ALL SELECT 'sender', sender, min(seq) FROM ledger GROUP BY sender)
