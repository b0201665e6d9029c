-- cumulative_awards
SELECT date, daily_total, (sum(daily_total) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_total
FROM (SELECT date, sum(trunc(value)::BIGINT)::BIGINT AS daily_total FROM (SELECT * FROM ledger WHERE recipient IS NULL OR recipient NOT IN ('Papdale', 'Charis')) WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY date)
