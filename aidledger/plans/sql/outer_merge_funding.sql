-- outer_merge_funding
WITH a AS (SELECT date, value, funded_by, count(*) AS n FROM (SELECT CASE WHEN regexp_full_match(date_allocated, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_allocated, '%d/%m/%Y')::DATE END AS date, TRY_CAST(trim(value) AS DECIMAL(18,2)) AS value, funded_by FROM voucher_feed) GROUP BY ALL),
b AS (SELECT date, value, funded_by, count(*) AS n FROM (SELECT CASE WHEN regexp_full_match(split_part(payment_date, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(split_part(payment_date, ' ', 1), '%d/%m/%Y')::DATE END AS date, TRY_CAST(trim(credit) AS DECIMAL(18,2)) AS value, 'CharisOIC' AS funded_by FROM provider_feed WHERE split_part(product_name, ' ', 1) = 'Shop') GROUP BY ALL),
c AS (SELECT date, value, funded_by, count(*) AS n FROM (SELECT CASE WHEN regexp_full_match(date_submitted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_submitted, '%d/%m/%Y')::DATE END AS date, TRY_CAST(trim(award_value) AS DECIMAL(18,2)) AS value, 'FuelBank' AS funded_by FROM referral_feed) GROUP BY ALL),
ab AS (
  SELECT coalesce(a.date, b.date) AS date, coalesce(a.value, b.value) AS value, coalesce(a.funded_by, b.funded_by) AS funded_by,
    CASE WHEN coalesce(a.n, 0) > 0 AND coalesce(b.n, 0) > 0 THEN a.n * b.n ELSE coalesce(a.n, 0) + coalesce(b.n, 0) END AS n
  FROM a FULL OUTER JOIN b ON a.date IS NOT DISTINCT FROM b.date AND a.value IS NOT DISTINCT FROM b.value AND a.funded_by IS NOT DISTINCT FROM b.funded_by),
abc AS (
  SELECT coalesce(ab.date, c.date) AS date, coalesce(ab.value, c.value) AS value, coalesce(ab.funded_by, c.funded_by) AS funded_by,
    CASE WHEN coalesce(ab.n, 0) > 0 AND coalesce(c.n, 0) > 0 THEN ab.n * c.n ELSE coalesce(ab.n, 0) + coalesce(c.n, 0) END AS n
  FROM ab FULL OUTER JOIN c ON ab.date IS NOT DISTINCT FROM c.date AND ab.value IS NOT DISTINCT FROM c.value AND ab.funded_by IS NOT DISTINCT FROM c.funded_by)
SELECT date, value, funded_by FROM abc, range(abc.n)
