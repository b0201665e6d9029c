-- provider_payments
SELECT seq, payment_id AS txn_code, CASE WHEN regexp_full_match(split_part(payment_date, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(payment_date, ' ', 1), '%d/%m/%Y')::DATE END AS date,
  CASE WHEN instr(payment_date, ' ') > 0 THEN substr(payment_date, instr(payment_date, ' ') + 1) END AS time,
  TRY_CAST(trim(cost) AS DECIMAL(18,2)) AS value, urn,
  CASE WHEN split_part(product_name, ' ', 1) = 'Tesco' THEN 'Food' WHEN split_part(product_name, ' ', 1) IN ('Paypoint', 'PayPoint', 'Post') THEN 'Electricity' ELSE split_part(product_name, ' ', 1) END AS type,
  CASE WHEN instr(product_name, ' ') > 0 THEN translate(regexp_extract(substr(product_name, instr(product_name, ' ') + 1), '(\S+)\s*$', 1), '[]''', '') END AS delivery_method,
  postcode, (TRY_CAST(trim(admin_fee) AS DECIMAL(18,2)) + TRY_CAST(trim(vat) AS DECIMAL(18,2)))::DECIMAL(18,2) AS admin_cost, 'Charis' AS store
FROM provider_feed
WHERE product_name IS NULL OR split_part(product_name, ' ', 1) NOT IN ('Starting', 'Shop', 'End')
