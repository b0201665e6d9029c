-- referral_to_ledger
SELECT (4000000000000000 + seq)::BIGINT AS seq, reference_number AS txn_code, CASE WHEN regexp_full_match(date_submitted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_submitted, '%d/%m/%Y')::DATE END AS date, NULL::VARCHAR AS time, 'FuelBank' AS sender, urn AS recipient, 'Electricity' AS type, TRY_CAST(trim(award_value) AS DECIMAL(18,2)) AS value, delivery_method, postcode, 0::DECIMAL(18,2) AS admin_cost FROM referral_feed
