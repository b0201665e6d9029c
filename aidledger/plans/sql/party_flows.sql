-- party_flows
WITH legs AS (SELECT recipient AS party, true AS inflow, date, value FROM ledger UNION ALL SELECT sender, false, date, value FROM ledger)
SELECT party, count(*) FILTER (WHERE inflow)::BIGINT AS n_received, coalesce(sum(value) FILTER (WHERE inflow), 0)::DECIMAL(38,2) AS received,
  count(*) FILTER (WHERE NOT inflow)::BIGINT AS n_sent, coalesce(sum(value) FILTER (WHERE NOT inflow), 0)::DECIMAL(38,2) AS sent,
  (coalesce(sum(value) FILTER (WHERE inflow), 0) - coalesce(sum(value) FILTER (WHERE NOT inflow), 0))::DECIMAL(38,2) AS net,
  min(date) AS first_date, max(date) AS last_date
FROM legs WHERE party IS NOT NULL GROUP BY party
