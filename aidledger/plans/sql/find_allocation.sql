-- find_allocation
SELECT q.seq, m.seq AS matched_seq, m.value AS matched_value FROM reversal_requests q LEFT JOIN (
  SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY recipient, type, date, time ORDER BY seq) = 1) m
ON q.recipient IS NOT DISTINCT FROM m.recipient AND q.type IS NOT DISTINCT FROM m.type AND q.date IS NOT DISTINCT FROM m.date AND q.time IS NOT DISTINCT FROM m.time
