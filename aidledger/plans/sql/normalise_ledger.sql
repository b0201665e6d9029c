-- normalise_ledger
SELECT seq, txn_code, date, time,
  CASE WHEN sender IN ('papadale', 'Papadale', 'Papdale Store', 'Papdale Stores', 'Papdale store', 'Papdale stores', 'papdale Store', 'papdale Stores', 'papdale store', 'papdale stores') THEN 'Papdale' WHEN sender IN ('OICCharis', 'OICOICCharis') THEN 'OIC Charis' ELSE sender END AS sender,
  CASE WHEN recipient IN ('papadale', 'Papadale', 'Papdale Store', 'Papdale Stores', 'Papdale store', 'Papdale stores', 'papdale Store', 'papdale Stores', 'papdale store', 'papdale stores') THEN 'Papdale' ELSE recipient END AS recipient,
  type, txn_type, value, currency, CASE WHEN delivery_method IN ('email', 'Email') THEN 'E-mail' WHEN delivery_method IN ('SMS', 'sms') THEN 'Text' WHEN delivery_method = 'Email - In Person' THEN 'In Person' ELSE delivery_method END AS delivery_method, postcode, admin_cost FROM ledger
