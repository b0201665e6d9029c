"""Jobs that load exports into typed tables and apply batches of requests.

Each run writes the request statuses once, then publishes the changed tables
together as the next version (see `aidledger.sources.versions`), and returns the
statuses read back from storage.  Runs start from the input folder, or from the
newest version where the session setting `spark.aidledger.current` is true.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.operators import wallets as ops
from aidledger.operators.totals import statement_totals, taken_out
from aidledger.plans.outputs import Run
from aidledger.sources import Snapshot, Tables, read_ledger, read_table, read_wallets, snapshot, tables_root, write_ledger
from aidledger.sources.catalog import INPUT_FORMAT_CONF


def change(tables: Snapshot, result: ops.Upkeep) -> None:
    """Make a batch's changes to the tables: new rows are added, removed rows taken out, small tables written anew.

    Totals kept beside the ledger follow it.
    """
    for name, rows in result.appended.items():
        tables.append(name, rows)
        if name == "ledger" and "statement_totals" in tables.tables:
            added = read_table(tables.spark, tables.tables[name][-1].path, name)
            tables.append("statement_totals", statement_totals(added))
    for name, (rows, by) in result.removed.items():
        if name == "ledger" and "statement_totals" in tables.tables:
            lost = tables.read(name).join(rows.select("seq"), "seq", "left_semi")
            tables.append("statement_totals", taken_out(statement_totals(lost)))
        tables.remove(name, rows, by)
    for name, rows in result.tables.items():
        if name not in result.appended and name not in result.removed:
            tables.replace(name, rows)


def _apply(t: Tables, job: str, result: ops.Upkeep) -> DataFrame:
    status = Run(t.spark, job).table(result.status, "status")
    changed = t.to_change(*result.tables, *result.appended)
    change(changed, result)
    changed.publish()
    return status


# Loads --------------------------------------------------------------------


def ingest_ledger(spark: SparkSession, base: str, fmt: str | None = None) -> DataFrame:
    """Load the transaction export into the typed ledger table.

    Nothing is dropped or changed except a missing admin cost, which becomes
    0.00.  The table is written clustered by date (see `write_ledger`), and
    the null counts staff check first are recorded beside it.
    """
    fmt = fmt or spark.conf.get(INPUT_FORMAT_CONF, "parquet")
    run = Run(spark, "ingest_ledger")
    path = write_ledger(read_ledger(spark, f"{base}/ledger.{fmt}", fmt, fill_admin_cost=True), run.path("ledger"))
    ledger = read_ledger(spark, path)
    nulls = ledger.agg(
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"null_{c}") for c in ("txn_code", "date", "value", "recipient")],
        F.count(F.lit(1)).alias("rows"),
    ).first()
    run.report(nulls.asDict())
    return ledger


def ingest_wallets(spark: SparkSession, base: str, fmt: str | None = None) -> DataFrame:
    """Load the wallet export (three document shapes) into one typed snapshot."""
    fmt = fmt or spark.conf.get(INPUT_FORMAT_CONF, "parquet")
    run = Run(spark, "ingest_wallets")
    return run.table(read_wallets(spark, f"{base}/wallets.{fmt}", fmt), "wallets")


def ingest_donations(spark: SparkSession, base: str, fmt: str | None = None) -> DataFrame:
    """Load recorded donations into the typed donations table."""
    fmt = fmt or spark.conf.get(INPUT_FORMAT_CONF, "parquet")
    run = Run(spark, "ingest_donations")
    return run.table(read_table(spark, f"{base}/donations.{fmt}", "donations", fmt), "donations")


# Request batches ----------------------------------------------------------


def allocate_funds(spark: SparkSession, base: str) -> DataFrame:
    """Apply award requests: statuses, appended 'Create' rows and moved balances."""
    t = Tables(spark, base)
    return _apply(t, "allocate_funds", ops.allocate_funds(t.ledger(), t.wallets(), t.table("allocation_requests")))


def submit_award_forms(spark: SparkSession, base: str, entered: str = "2025-12-31 09:30") -> DataFrame:
    """Complete award forms as entered at a given time, apply them, and return each form with its status."""
    t = Tables(spark, base)
    stamp = F.lit(entered).cast("timestamp")
    forms = Run(spark, "submit_award_forms").table(ops.complete_award_forms(t.table("allocation_requests"), t.ledger(), stamp), "forms")
    status = _apply(t, "submit_award_forms", ops.allocate_funds(t.ledger(), t.wallets(), forms))
    return forms.join(status.select("seq", "status"), "seq").select(
        "seq", "txn_code", "date", "time", "recipient", "type", "value", "currency", "status"
    )


def reverse_allocations(spark: SparkSession, base: str) -> DataFrame:
    """Undo awards: remove the matched ledger rows and reverse their balance moves."""
    t = Tables(spark, base)
    return _apply(t, "reverse_allocations", ops.reverse_allocations(t.ledger(), t.wallets(), t.table("reversal_requests")))


def open_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Open client and store wallets with unique URNs and usernames."""
    t = Tables(spark, base)
    return _apply(t, "open_wallets", ops.open_wallets(t.wallets(), t.table("wallet_requests")))


def open_funder_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Open single-balance funder wallets with unique URNs."""
    t = Tables(spark, base)
    return _apply(t, "open_funder_wallets", ops.open_funder_wallets(t.wallets(), t.table("wallet_requests")))


def close_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Close wallets by URN, whatever their balance."""
    t = Tables(spark, base)
    return _apply(t, "close_wallets", ops.close_wallets(t.wallets(), t.table("wallet_requests")))


def settle_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Subtract payments made to parties from one balance type each."""
    t = Tables(spark, base)
    return _apply(t, "settle_wallets", ops.settle_wallets(t.wallets(), t.table("settlement_requests")))


def record_donations(spark: SparkSession, base: str) -> DataFrame:
    """Record donations and raise funder balances."""
    t = Tables(spark, base)
    return _apply(t, "record_donations", ops.record_donations(t.donations(), t.wallets(), t.table("donation_requests")))


def reverse_donations(spark: SparkSession, base: str) -> DataFrame:
    """Undo donations by exact match and lower funder balances."""
    t = Tables(spark, base)
    return _apply(t, "reverse_donations", ops.reverse_donations(t.donations(), t.wallets(), t.table("donation_requests")))


def add_vouchers(spark: SparkSession, base: str) -> DataFrame:
    """Append vouchers to the voucher feed with defaults filled."""
    t = Tables(spark, base)
    return _apply(t, "add_vouchers", ops.add_vouchers(t.voucher_feed(), t.table("voucher_requests")))


def remove_vouchers(spark: SparkSession, base: str) -> DataFrame:
    """Remove one voucher per removal request by code."""
    t = Tables(spark, base)
    return _apply(t, "remove_vouchers", ops.remove_vouchers(t.voucher_feed(), t.table("voucher_requests")))


def current_tables(spark: SparkSession, base: str) -> Tables:
    """The tables as earlier runs left them; those of `base` that none has changed."""
    return Tables(spark, base, published=snapshot(spark, tables_root(spark)))


def keep_statement_totals(spark: SparkSession, base: str) -> DataFrame:
    """Store the ledger's totals in the published version, from where every later run keeps them up to date."""
    t = current_tables(spark, base)
    changed = t.to_change("ledger")
    changed.replace("statement_totals", statement_totals(t.ledger()))
    changed.publish()
    return changed.read("statement_totals")


UPKEPT = ("wallets", "donations", "ledger")


def apply_all(spark: SparkSession, t: Tables, movements: bool = False) -> dict[str, DataFrame]:
    """Apply every waiting request to the tables of `t`, step by step, and publish the result.

    Each step reads the tables that the step before it left.  Statuses and
    changes are written once per step, so later steps never recompute
    earlier ones; the final wallets, donations and ledger appear together.
    With `movements`, the result also holds the bank statement of the wallets.
    """
    run = Run(spark, "upkeep_run")
    now = t.to_change(*UPKEPT)
    wallet_requests, donation_requests = t.table("wallet_requests"), t.table("donation_requests")
    steps: dict[str, Callable[[], ops.Upkeep]] = {
        "close_wallets": lambda: ops.close_wallets(now.read("wallets"), wallet_requests),
        "open_wallets": lambda: ops.open_wallets(now.read("wallets"), wallet_requests),
        "open_funder_wallets": lambda: ops.open_funder_wallets(now.read("wallets"), wallet_requests),
        "record_donations": lambda: ops.record_donations(now.read("donations"), now.read("wallets"), donation_requests),
        "allocate_funds": lambda: ops.allocate_funds(now.read("ledger"), now.read("wallets"), t.table("allocation_requests")),
        "reverse_allocations": lambda: ops.reverse_allocations(now.read("ledger"), now.read("wallets"), t.table("reversal_requests")),
        "settle_wallets": lambda: ops.settle_wallets(now.read("wallets"), t.table("settlement_requests")),
        "reverse_donations": lambda: ops.reverse_donations(now.read("donations"), now.read("wallets"), donation_requests),
    }
    opening, moves = None, []
    for number, (step, apply) in enumerate(steps.items(), 1):
        result = apply()
        run.table(result.status, f"{step}_status")
        if movements and result.moves is not None:
            opening = now.read("wallets") if opening is None else opening
            moves.append(run.table(result.moves.select(F.lit(number).alias("step"), "*"), f"{step}_moves"))
        change(now, result)
    statement = {}
    if moves:
        every = reduce(DataFrame.unionByName, moves)
        statement["movements"] = run.table(ops.wallet_movements(opening, every), "movements")
    now.publish()
    return {name: now.read(name) for name in UPKEPT} | statement


def upkeep_run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all waiting requests to the stored tables; returns the wallets afterwards."""
    wallets = apply_all(spark, Tables(spark, base))["wallets"]
    return wallets.select("urn", "username", "electricity", "food", "cash", "misc", "balance")


def wallet_movements(spark: SparkSession, base: str) -> DataFrame:
    """Apply all waiting requests and return the bank statement: each change to a balance, its request and the balance after it."""
    return apply_all(spark, Tables(spark, base), movements=True)["movements"]
