-- voucher_to_ledger
SELECT seq, voucher_code AS txn_code, CASE WHEN regexp_full_match(date_allocated, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_allocated, '%d/%m/%Y')::DATE END AS date, NULL::VARCHAR AS time, funded_by AS sender, urn AS recipient, type, TRY_CAST(trim(value) AS DECIMAL(18,2)) AS value, 'SMS' AS delivery_method, NULL::VARCHAR AS postcode, 0::DECIMAL(18,2) AS admin_cost FROM voucher_feed
UNION ALL
SELECT (1000000000000000 + seq)::BIGINT, voucher_code || '_1', CASE WHEN regexp_full_match(date_allocated, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_allocated, '%d/%m/%Y')::DATE END, NULL::VARCHAR, urn, store, type, TRY_CAST(trim(value) AS DECIMAL(18,2)), 'SMS', NULL::VARCHAR, 0::DECIMAL(18,2) FROM voucher_feed
