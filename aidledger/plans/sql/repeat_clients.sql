-- repeat_clients
SELECT recipient, count(txn_code)::BIGINT AS number_issued, trunc(coalesce(sum(value), 0))::BIGINT AS total_value,
  list(strftime(date, '%m/%d/%Y') ORDER BY seq) AS dates
FROM ledger WHERE recipient IS NOT NULL GROUP BY recipient HAVING count(txn_code) >= 2
