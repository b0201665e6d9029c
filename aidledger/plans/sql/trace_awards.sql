-- trace_awards
WITH r AS (SELECT seq, date, type, sender, recipient, value, coalesce(txn_type = 'Spend', false) OR coalesce(ends_with(txn_code, '_1'), false) AS spend FROM ledger WHERE value > 0),
l AS (SELECT *, CASE WHEN spend THEN sender ELSE recipient END AS client FROM r),
p AS (SELECT *, sum(value) OVER (PARTITION BY client, type, spend ORDER BY date NULLS LAST, seq) AS stop,
  sum(value) OVER (PARTITION BY client, type, spend) AS total FROM l WHERE client IS NOT NULL),
x AS (SELECT a.client, a.type, a.seq AS award_seq, a.sender AS funder, s.seq AS spend_seq, s.recipient AS store,
  (least(a.stop, s.stop) - greatest(a.stop - a.value, s.stop - s.value))::DECIMAL(18,2) AS amount, (s.date - a.date)::INTEGER AS days_until_used
  FROM p a JOIN p s ON NOT a.spend AND s.spend AND a.client = s.client AND a.type IS NOT DISTINCT FROM s.type
  AND a.stop - a.value < s.stop AND s.stop - s.value < a.stop),
u AS (SELECT l.seq, l.client, l.type, l.sender, l.recipient, l.spend, l.value - coalesce(m.amount, 0) AS rest FROM l
  LEFT JOIN (SELECT award_seq AS seq, sum(amount) AS amount FROM x GROUP BY 1 UNION ALL SELECT spend_seq, sum(amount) FROM x GROUP BY 1) m ON m.seq = l.seq)
SELECT * FROM x UNION ALL
SELECT client, type, CASE WHEN NOT spend THEN seq END, CASE WHEN NOT spend THEN sender END, CASE WHEN spend THEN seq END, CASE WHEN spend THEN recipient END,
  rest::DECIMAL(18,2), NULL FROM u WHERE rest > 0
