"""DataFrame-to-DataFrame operators of the aid-fund ledger.

- `ordering`: skew-proof running sums, numbering and first-per-key picks.
- `statements`: store accounts and statements with running totals.
- `audits`: repeat clients, duplicate codes, bad dates, totals.
- `analytics`: the tables behind the public charts.
- `feeds`: conforming the voucher, provider and referral feeds.
- `lookups`: batch versions of the wallet forms' lookups.
- `wallets`: batch wallet upkeep (allocate, undo, open, close, settle, donate).
"""
