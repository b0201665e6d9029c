-- ingest_donations
SELECT * FROM donations
