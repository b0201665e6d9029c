-- donations_on_day
SELECT q.seq AS request_seq, d.* FROM donation_requests q JOIN donations d ON d.funded_by = q.funded_by AND d.date = q.date WHERE q.action = 'reverse'
