-- staff_audit_report
WITH rc AS (SELECT recipient, count(txn_code)::BIGINT AS number_issued, trunc(coalesce(sum(value), 0))::BIGINT AS total_value,
  list(strftime(date, '%m/%d/%Y') ORDER BY seq) AS dates
FROM ledger WHERE recipient IS NOT NULL GROUP BY recipient HAVING count(txn_code) >= 2),
dc AS (SELECT txn_code, count(*)::BIGINT AS count, list(strftime(date, '%d/%m/%Y') ORDER BY seq) AS dates
FROM ledger WHERE txn_code IS NOT NULL GROUP BY txn_code HAVING count(*) >= 2),
md AS (SELECT seq, recipient, value, type, txn_code FROM ledger WHERE date IS NULL),
us AS (SELECT seq, txn_code, date, sender, recipient, value FROM (
  SELECT seq, txn_code, date, sender, CASE WHEN recipient IN ('papadale', 'Papadale', 'Papdale Store', 'Papdale Stores', 'Papdale store', 'Papdale stores', 'papdale Store', 'papdale Stores', 'papdale store', 'papdale stores') THEN 'Papdale' ELSE recipient END AS recipient, value FROM ledger
  WHERE coalesce(txn_type = 'Spend', false) OR coalesce(suffix(txn_code, '_1'), false))
WHERE recipient IS NULL OR recipient NOT IN ('Papdale', 'RGU')),
pr AS (SELECT seq, date, txn_code, sender, type, value, trunc(value)::BIGINT AS amount,
  (sum(trunc(value)::BIGINT) OVER (ORDER BY date, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_total
FROM (SELECT * FROM (SELECT seq, txn_code, date, sender, CASE WHEN recipient IN ('papadale', 'Papadale', 'Papdale Store', 'Papdale Stores', 'Papdale store', 'Papdale stores', 'papdale Store', 'papdale Stores', 'papdale store', 'papdale stores') THEN 'Papdale' ELSE recipient END AS recipient, type, value FROM ledger)
  QUALIFY row_number() OVER (PARTITION BY txn_code ORDER BY seq) = 1)
WHERE recipient = 'Papdale' AND value IS NOT NULL AND date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'),
nb AS (SELECT i.total_income, s.total_spend, round(i.total_income::DECIMAL(38,2) - s.total_spend, 2)::DECIMAL(38,2) AS net_balance FROM (SELECT coalesce(sum(trunc(value)::BIGINT), 0)::BIGINT AS total_income FROM (SELECT seq, CASE WHEN regexp_full_match(date_allocated, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_allocated, '%d/%m/%Y')::DATE END AS date, TRY_CAST(trim(value) AS DECIMAL(18,2)) AS value, funded_by FROM voucher_feed
UNION ALL
SELECT (2000000000000000 + seq)::BIGINT AS seq, CASE WHEN regexp_full_match(split_part(payment_date, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(payment_date, ' ', 1), '%d/%m/%Y')::DATE END AS date, TRY_CAST(trim(credit) AS DECIMAL(18,2)) AS value, 'CharisOIC' AS funded_by FROM provider_feed WHERE split_part(product_name, ' ', 1) = 'Shop'
UNION ALL
SELECT (4000000000000000 + seq)::BIGINT AS seq, CASE WHEN regexp_full_match(date_submitted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_submitted, '%d/%m/%Y')::DATE END AS date, TRY_CAST(trim(award_value) AS DECIMAL(18,2)) AS value, 'FuelBank' AS funded_by FROM referral_feed) WHERE value IS NOT NULL) i, (SELECT (coalesce(sum(value), 0) + coalesce(sum(admin_cost), 0))::DECIMAL(38,2) AS total_spend FROM (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY txn_code ORDER BY seq) = 1)) s)
SELECT (SELECT count(*) FROM rc) AS repeat_clients, (SELECT count(*) FROM dc) AS duplicate_codes,
  (SELECT count(*) FROM md) AS missing_dates, (SELECT count(*) FROM us) AS unknown_stores,
  (SELECT count(*) FROM pr) AS papdale_receipts, nb.total_spend, nb.total_income, nb.net_balance
FROM nb
