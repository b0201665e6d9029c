-- date_lists
SELECT sender, count(*)::BIGINT AS n, list(strftime(date, '%d/%m/%Y') ORDER BY seq) AS dates
FROM ledger WHERE sender IS NOT NULL GROUP BY sender
