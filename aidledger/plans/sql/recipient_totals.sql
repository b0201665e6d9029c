-- recipient_totals
SELECT recipient, trunc(coalesce(sum(value), 0))::BIGINT AS total_value FROM ledger WHERE recipient IS NOT NULL GROUP BY recipient
