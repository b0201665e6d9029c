"""Spark jobs for an aid-fund voucher ledger: money moves from funders to
clients to stores.  Feeds are harmonised into one ledger, statements and
store accounts carry running totals, audits flag repeat clients, duplicate
codes and bad dates, chart tables summarise spending, and wallet upkeep runs
as batch and streaming jobs."""

__version__ = "0.1.0"
