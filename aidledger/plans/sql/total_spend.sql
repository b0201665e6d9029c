-- total_spend
SELECT (coalesce(sum(value), 0) + coalesce(sum(admin_cost), 0))::DECIMAL(38,2) AS total_spend FROM (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY txn_code ORDER BY seq) = 1)
