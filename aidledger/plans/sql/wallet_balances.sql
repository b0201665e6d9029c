-- wallet_balances
SELECT seq, urn, 'Electricity' AS balance_type, electricity AS balance FROM wallets WHERE electricity IS NOT NULL
UNION ALL SELECT seq, urn, 'Food', food FROM wallets WHERE food IS NOT NULL
UNION ALL SELECT seq, urn, 'Cash', cash FROM wallets WHERE cash IS NOT NULL
UNION ALL SELECT seq, urn, 'Misc', misc FROM wallets WHERE misc IS NOT NULL
UNION ALL SELECT seq, urn, 'Balance', balance FROM wallets WHERE balance IS NOT NULL
