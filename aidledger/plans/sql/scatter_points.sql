-- scatter_points
SELECT date, value, count(*)::BIGINT AS n FROM (SELECT * FROM ledger WHERE recipient IN ('Papdale', 'Charis', 'Unknown')) GROUP BY date, value
