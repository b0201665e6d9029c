-- store_spend
SELECT seq, date, value, recipient, type, CASE WHEN delivery_method IN ('email', 'Email') THEN 'E-mail' WHEN delivery_method IN ('SMS', 'sms') THEN 'Text' WHEN delivery_method = 'Email - In Person' THEN 'In Person' ELSE delivery_method END AS delivery_method, postcode FROM (SELECT * FROM ledger WHERE recipient IN ('Papdale', 'Charis', 'Unknown'))
