-- ingest_wallets
SELECT *, CASE WHEN username IS NOT NULL THEN 'client' WHEN balance IS NOT NULL THEN 'funder' ELSE 'legacy' END AS shape FROM wallets
