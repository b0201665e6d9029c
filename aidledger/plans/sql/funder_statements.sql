-- funder_statements
SELECT seq, txn_code, date, time, sender, recipient, type, value, delivery_method, postcode, admin_cost, trunc(value)::BIGINT AS amount,
  (sum(trunc(value)::BIGINT) OVER (PARTITION BY sender ORDER BY date, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_total
FROM ledger WHERE sender IN ('OICNew', 'Foodbank', 'OICemergency') AND value IS NOT NULL AND date BETWEEN DATE '2020-01-01' AND DATE '2025-01-01'
