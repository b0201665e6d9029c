-- voucher_funding
SELECT seq, CASE WHEN regexp_full_match(date_allocated, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_allocated, '%d/%m/%Y')::DATE END AS date, TRY_CAST(trim(value) AS DECIMAL(18,2)) AS value, funded_by FROM voucher_feed
