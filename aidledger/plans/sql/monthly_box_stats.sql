-- monthly_box_stats
WITH v AS (SELECT seq, month(date)::INTEGER AS month, value FROM (SELECT * FROM ledger WHERE recipient IN ('Papdale', 'Charis', 'Unknown')) WHERE date IS NOT NULL AND value IS NOT NULL),
r AS (SELECT month, value::DOUBLE AS x, row_number() OVER (PARTITION BY month ORDER BY value) - 1 AS pos, count(*) OVER (PARTITION BY month) AS n FROM v),
n AS (SELECT DISTINCT month, n FROM r),
p AS (SELECT month, n, q, greatest(least(n * q - 0.5, n - 1), 0) AS h FROM n, (VALUES (0.25), (0.5), (0.75)) t(q)),
qv AS (SELECT p.month, p.n, p.q, lo.x + (hi.x - lo.x) * (p.h - floor(p.h)) AS val FROM p
  JOIN r lo ON lo.month = p.month AND lo.pos = floor(p.h)
  JOIN r hi ON hi.month = p.month AND hi.pos = least(floor(p.h) + 1, p.n - 1)),
s AS (SELECT month, n, max(val) FILTER (WHERE q = 0.25) AS q1, max(val) FILTER (WHERE q = 0.5) AS median, max(val) FILTER (WHERE q = 0.75) AS q3 FROM qv GROUP BY month, n)
SELECT s.month, s.n::BIGINT AS n, q1, median, q3,
  min(r.x) FILTER (WHERE r.x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(r.x) FILTER (WHERE r.x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
FROM s JOIN r ON r.month = s.month GROUP BY s.month, s.n, q1, median, q3
