-- spend_by_group
SELECT recipient, type, count(*)::BIGINT AS n, sum(value)::DECIMAL(38,2) AS total_value FROM (SELECT * FROM ledger WHERE recipient IN ('Papdale', 'Charis', 'Unknown')) GROUP BY recipient, type
