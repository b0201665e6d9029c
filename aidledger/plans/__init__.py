"""Runnable jobs: each takes the session and the folder of stored tables.

- `reports`: read-only jobs (statements, audits, chart tables, lookups, feeds).
- `upkeep`: loads and request batches that publish new table versions.
- `streams`: streaming jobs run over the files that have arrived.

`sql/` holds DuckDB SQL stating what many of the jobs return; the tests
compare the jobs with it.
"""
