-- all_funding
SELECT seq, CASE WHEN regexp_full_match(date_allocated, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_allocated, '%d/%m/%Y')::DATE END AS date, TRY_CAST(trim(value) AS DECIMAL(18,2)) AS value, funded_by FROM voucher_feed
UNION ALL
SELECT (2000000000000000 + seq)::BIGINT AS seq, CASE WHEN regexp_full_match(split_part(payment_date, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(payment_date, ' ', 1), '%d/%m/%Y')::DATE END AS date, TRY_CAST(trim(credit) AS DECIMAL(18,2)) AS value, 'CharisOIC' AS funded_by FROM provider_feed WHERE split_part(product_name, ' ', 1) = 'Shop'
UNION ALL
SELECT (4000000000000000 + seq)::BIGINT AS seq, CASE WHEN regexp_full_match(date_submitted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_submitted, '%d/%m/%Y')::DATE END AS date, TRY_CAST(trim(award_value) AS DECIMAL(18,2)) AS value, 'FuelBank' AS funded_by FROM referral_feed
