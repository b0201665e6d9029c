-- issue_counts
SELECT recipient, count(txn_code)::BIGINT AS number_issued FROM ledger WHERE recipient IS NOT NULL GROUP BY recipient HAVING count(txn_code) >= 2
