"""Table readers and writers."""

from aidledger.sources.catalog import Tables, tables_root
from aidledger.sources.sinks import (
    csv_ready,
    export_csv,
    export_csv_per_key,
    write_ledger,
    write_table,
)
from aidledger.sources.tables import (
    conform,
    read_donations,
    read_ledger,
    read_provider_feed,
    read_referral_feed,
    read_table,
    read_voucher_feed,
    read_wallets,
    wallet_shape,
)
from aidledger.sources.versions import Conflict, Snapshot, snapshot

__all__ = [
    "Conflict",
    "Snapshot",
    "Tables",
    "conform",
    "csv_ready",
    "export_csv",
    "export_csv_per_key",
    "read_donations",
    "read_ledger",
    "read_provider_feed",
    "read_referral_feed",
    "read_table",
    "read_voucher_feed",
    "read_wallets",
    "snapshot",
    "tables_root",
    "wallet_shape",
    "write_ledger",
    "write_table",
]
