-- unknown_stores
SELECT seq, txn_code, date, sender, recipient, value FROM (
  SELECT seq, txn_code, date, sender, CASE WHEN recipient IN ('papadale', 'Papadale', 'Papdale Store', 'Papdale Stores', 'Papdale store', 'Papdale stores', 'papdale Store', 'papdale Stores', 'papdale store', 'papdale stores') THEN 'Papdale' ELSE recipient END AS recipient, value FROM ledger
  WHERE coalesce(txn_type = 'Spend', false) OR coalesce(suffix(txn_code, '_1'), false))
WHERE recipient IS NULL OR recipient NOT IN ('Papdale', 'RGU')
