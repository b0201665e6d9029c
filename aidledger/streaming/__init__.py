"""Structured Streaming jobs that keep the ledger, totals and wallets current."""

__all__ = [
]
