-- harmonise_feeds
SELECT *, NULL::VARCHAR AS txn_type, NULL::VARCHAR AS currency FROM (SELECT seq, voucher_code AS txn_code, CASE WHEN regexp_full_match(date_allocated, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_allocated, '%d/%m/%Y')::DATE END AS date, NULL::VARCHAR AS time, funded_by AS sender, urn AS recipient, type, TRY_CAST(trim(value) AS DECIMAL(18,2)) AS value, 'SMS' AS delivery_method, NULL::VARCHAR AS postcode, 0::DECIMAL(18,2) AS admin_cost FROM voucher_feed
UNION ALL
SELECT (1000000000000000 + seq)::BIGINT, voucher_code || '_1', CASE WHEN regexp_full_match(date_allocated, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_allocated, '%d/%m/%Y')::DATE END, NULL::VARCHAR, urn, store, type, TRY_CAST(trim(value) AS DECIMAL(18,2)), 'SMS', NULL::VARCHAR, 0::DECIMAL(18,2) FROM voucher_feed
UNION ALL
SELECT * FROM (WITH p AS (SELECT seq, payment_id AS txn_code, CASE WHEN regexp_full_match(split_part(payment_date, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(payment_date, ' ', 1), '%d/%m/%Y')::DATE END AS date,
  CASE WHEN instr(payment_date, ' ') > 0 THEN substr(payment_date, instr(payment_date, ' ') + 1) END AS time,
  TRY_CAST(trim(cost) AS DECIMAL(18,2)) AS value, urn,
  CASE WHEN split_part(product_name, ' ', 1) = 'Tesco' THEN 'Food' WHEN split_part(product_name, ' ', 1) IN ('Paypoint', 'PayPoint', 'Post') THEN 'Electricity' ELSE split_part(product_name, ' ', 1) END AS type,
  CASE WHEN instr(product_name, ' ') > 0 THEN translate(regexp_extract(substr(product_name, instr(product_name, ' ') + 1), '(\S+)\s*$', 1), '[]''', '') END AS delivery_method,
  postcode, (TRY_CAST(trim(admin_fee) AS DECIMAL(18,2)) + TRY_CAST(trim(vat) AS DECIMAL(18,2)))::DECIMAL(18,2) AS admin_cost, 'Charis' AS store
FROM provider_feed
WHERE product_name IS NULL OR split_part(product_name, ' ', 1) NOT IN ('Starting', 'Shop', 'End'))
SELECT (2000000000000000 + seq)::BIGINT AS seq, txn_code, date, time, 'CharisOIC' AS sender, urn AS recipient, type, value, delivery_method, postcode, admin_cost FROM p
UNION ALL
SELECT (3000000000000000 + seq)::BIGINT, txn_code || '_1', date, time, urn, store, type, value, delivery_method, postcode, admin_cost FROM p)
UNION ALL
SELECT (4000000000000000 + seq)::BIGINT AS seq, reference_number AS txn_code, CASE WHEN regexp_full_match(date_submitted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_submitted, '%d/%m/%Y')::DATE END AS date, NULL::VARCHAR AS time, 'FuelBank' AS sender, urn AS recipient, 'Electricity' AS type, TRY_CAST(trim(award_value) AS DECIMAL(18,2)) AS value, delivery_method, postcode, 0::DECIMAL(18,2) AS admin_cost FROM referral_feed)
