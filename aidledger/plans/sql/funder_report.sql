-- funder_report
WITH d AS (SELECT CASE WHEN funded_by IN ('OICCharis', 'OICOICCharis') THEN 'OIC Charis' ELSE funded_by END AS funder, date, value FROM donations),
a AS (SELECT CASE WHEN sender IN ('OICCharis', 'OICOICCharis') THEN 'OIC Charis' ELSE sender END AS funder, date, value, recipient FROM ledger),
m AS (SELECT funder, date_trunc('month', date)::DATE AS month, 1 AS given, value, NULL AS recipient FROM d WHERE date IS NOT NULL AND value IS NOT NULL
  UNION ALL SELECT funder, date_trunc('month', date)::DATE, 0, value, recipient FROM a
  WHERE date IS NOT NULL AND value IS NOT NULL AND funder IN (SELECT funder FROM d)),
s AS (SELECT funder, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m GROUP BY funder),
g AS (SELECT s.funder, s.month, count(*) FILTER (given = 1) AS n_donations, coalesce(sum(value) FILTER (given = 1), 0)::DECIMAL(38,2) AS donated,
  count(*) FILTER (given = 0) AS n_awards, coalesce(sum(value) FILTER (given = 0), 0)::DECIMAL(38,2) AS awarded, count(DISTINCT recipient) AS clients
  FROM s LEFT JOIN m ON m.funder = s.funder AND m.month = s.month GROUP BY s.funder, s.month),
c AS (SELECT *, (sum(donated - awarded) OVER (PARTITION BY funder ORDER BY month))::DECIMAL(38,2) AS closing_balance FROM g)
SELECT funder, month, (closing_balance - donated + awarded)::DECIMAL(38,2) AS opening_balance, n_donations, donated, n_awards, awarded, clients, closing_balance FROM c
