-- used_before_allocated
SELECT seq, voucher_code, a AS date_allocated, c AS date_collected, (c - a)::INTEGER AS days_until_used, urn, store FROM (
  SELECT *, CASE WHEN regexp_full_match(date_allocated, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_allocated, '%d/%m/%Y')::DATE END AS a, CASE WHEN regexp_full_match(date_collected, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_collected, '%d/%m/%Y')::DATE END AS c FROM voucher_feed) WHERE c - a < 0
