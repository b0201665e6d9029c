-- spend_by_month
SELECT month(date)::INTEGER AS month, type, count(*)::BIGINT AS n, sum(value)::DECIMAL(38,2) AS total_value FROM (SELECT * FROM ledger WHERE recipient IN ('Papdale', 'Charis', 'Unknown')) WHERE date IS NOT NULL GROUP BY 1, type
