-- find_wallets
SELECT * FROM wallets WHERE urn IN (SELECT urn FROM settlement_requests WHERE urn IS NOT NULL)
