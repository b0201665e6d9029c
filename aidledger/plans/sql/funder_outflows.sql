-- funder_outflows
SELECT seq, date, value, sender AS funded_by FROM ledger WHERE sender IN ('OICNew', 'Foodbank', 'OICemergency')
