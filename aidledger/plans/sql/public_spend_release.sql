-- public_spend_release
WITH r AS (SELECT date_trunc('month', date)::DATE AS month, recipient, type, nullif(upper(split_part(trim(postcode), ' ', 1)), '') AS area, sender, value
  FROM ledger WHERE recipient IN ('Papdale', 'Charis', 'Unknown') AND date IS NOT NULL AND value IS NOT NULL),
k AS (SELECT month, recipient, type, area FROM r GROUP BY ALL HAVING count(DISTINCT sender) >= 5 AND area IS NOT NULL),
j AS (SELECT r.month, r.recipient, r.type, k.area, r.sender, r.value FROM r LEFT JOIN k
  ON r.month = k.month AND r.recipient = k.recipient AND r.type IS NOT DISTINCT FROM k.type AND r.area = k.area)
SELECT month, recipient, type, area, count(DISTINCT sender) AS clients, count(*) AS n, sum(value)::DECIMAL(38,2) AS total
FROM j GROUP BY month, recipient, type, area HAVING count(DISTINCT sender) >= 5
