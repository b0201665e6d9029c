-- referral_funding
SELECT (4000000000000000 + seq)::BIGINT AS seq, CASE WHEN regexp_full_match(date_submitted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_submitted, '%d/%m/%Y')::DATE END AS date, TRY_CAST(trim(award_value) AS DECIMAL(18,2)) AS value, 'FuelBank' AS funded_by FROM referral_feed
