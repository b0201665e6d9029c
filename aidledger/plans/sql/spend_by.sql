-- spend_by
SELECT CASE WHEN delivery_method IN ('email', 'Email') THEN 'E-mail' WHEN delivery_method IN ('SMS', 'sms') THEN 'Text' WHEN delivery_method = 'Email - In Person' THEN 'In Person' ELSE delivery_method END AS delivery_method, count(*)::BIGINT AS n, sum(value)::DECIMAL(38,2) AS total_value FROM (SELECT * FROM ledger WHERE recipient IN ('Papdale', 'Charis', 'Unknown')) GROUP BY 1
