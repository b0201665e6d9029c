-- wallet_conflicts
SELECT seq, urn, username, CASE WHEN urn IN (SELECT urn FROM wallets WHERE urn IS NOT NULL) THEN 'urn_exists'
  WHEN username IN (SELECT username FROM wallets WHERE username IS NOT NULL) THEN 'username_taken' END AS conflict
FROM wallet_requests WHERE action = 'open'
