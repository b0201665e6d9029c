-- duplicate_codes
SELECT txn_code, count(*)::BIGINT AS count, list(strftime(date, '%d/%m/%Y') ORDER BY seq) AS dates
FROM ledger WHERE txn_code IS NOT NULL GROUP BY txn_code HAVING count(*) >= 2
