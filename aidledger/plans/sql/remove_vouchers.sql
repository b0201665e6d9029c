-- remove_vouchers
SELECT seq, voucher_code, CASE WHEN removed_seq IS NOT NULL THEN 'removed' ELSE 'no_match' END AS status, removed_seq
FROM (SELECT q.*, r.seq AS removed_seq FROM
  (SELECT *, row_number() OVER (PARTITION BY voucher_code ORDER BY seq) AS k FROM (SELECT * FROM voucher_requests WHERE action = 'remove')) q
  LEFT JOIN (SELECT voucher_code, seq, row_number() OVER (PARTITION BY voucher_code ORDER BY seq) AS k FROM (SELECT * FROM voucher_feed WHERE voucher_code IS NOT NULL)) r
  ON q.voucher_code IS NOT DISTINCT FROM r.voucher_code AND q.k = r.k)
