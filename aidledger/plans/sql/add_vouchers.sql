-- add_vouchers
SELECT (SELECT max(seq) FROM voucher_feed) + row_number() OVER (ORDER BY seq) AS seq, voucher_code, date_allocated, date_collected, funded_by,
  coalesce(store, 'papale') AS store, coalesce(type, 'Electricity') AS type, urn, coalesce(value, '0') AS value
FROM voucher_requests WHERE action = 'add'
