"""Statements: filtered listings with running totals, and signed store accounts.

A statement filters first and accumulates afterwards, so its total starts
at zero and carries no opening balance.  Totals run in (date, seq) order;
in a store account a receipt comes before a send of the same row.

Statements take the ledger's stored totals as `totals` where there are any
(see `aidledger.operators.totals`), and then read their rows only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger import config
from aidledger.functions import normalise_store, whole_pounds
from aidledger.operators.ordering import first_per_key, running_sum
from aidledger.operators.totals import covers, summary_rows
from aidledger.schemas import LEDGER, MONEY, REPORT_COLUMNS

RECEIVED = "received"
SENT = "sent"


def transactions_between(df: DataFrame, start: str = config.REPORT_START, end: str = config.REPORT_END) -> DataFrame:
    """Rows dated within [start, end]; undated rows drop."""
    return df.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def ledger_view(ledger: DataFrame) -> DataFrame:
    """seq and the ten report columns, every row as stored."""
    return ledger.select("seq", *REPORT_COLUMNS)


def all_transactions_report(ledger: DataFrame, start: str = config.REPORT_START, end: str = config.REPORT_END) -> DataFrame:
    """The 'All' report: every transaction dated within the range, report columns only."""
    return ledger_view(transactions_between(ledger, start, end))


def store_movements(ledger: DataFrame, stores: Sequence[str] = config.ACCOUNT_STORES) -> DataFrame:
    """Each listed store's receipts (+value) and sends (-value), in one scan.

    A row can be a receipt of one store and a send of another (or both of one
    store, for a self-transfer); each role gives its own output row.
    """
    stores = list(stores)
    legs = F.array(
        F.struct(F.col("recipient").alias("store"), F.lit(RECEIVED).alias("direction"), F.lit(0).alias("_dir_rank")),
        F.struct(F.col("sender").alias("store"), F.lit(SENT).alias("direction"), F.lit(1).alias("_dir_rank")),
    )
    touched = ledger.where(F.col("recipient").isin(stores) | F.col("sender").isin(stores))
    return (
        touched.select("*", F.inline(legs))
        .where(F.col("store").isin(stores))
        .withColumn("_sign", F.when(F.col("_dir_rank") == 0, F.lit(1)).otherwise(F.lit(-1)))
    )


def signed_store_movements(ledger: DataFrame, stores: Sequence[str] = config.ACCOUNT_STORES) -> DataFrame:
    """Store movements with the exact signed amount, no date filter."""
    return store_movements(ledger, stores).select(
        "store",
        "seq",
        "direction",
        "date",
        "txn_code",
        "type",
        "txn_type",
        (F.col("value") * F.col("_sign")).cast(MONEY).alias("signed_value"),
    )


def store_account(
    ledger: DataFrame,
    stores: Sequence[str] = config.ACCOUNT_STORES,
    start: str = config.REPORT_START,
    end: str = config.ACCOUNT_END,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Each store's signed account in whole pounds with a running total.

    Rows with no date or no value drop; a send is negated after truncation.
    """
    summary = None
    if totals is not None and covers("recipient", stores):
        received, sent = (
            summary_rows(transactions_between(totals, start, end), role, stores, "store", amount, "value")
            for role, amount in (("recipient", F.col("pounds")), ("sender", -F.col("pounds")))
        )
        summary = received.unionByName(sent)
    entries = account_entries(ledger, stores, start, end)
    return running_sum(entries, "value", ["date", "seq", "_dir_rank"], ["store"], summary=summary).drop("_dir_rank")


def account_entries(
    ledger: DataFrame,
    stores: Sequence[str] = config.ACCOUNT_STORES,
    start: str = config.REPORT_START,
    end: str = config.ACCOUNT_END,
) -> DataFrame:
    """The signed whole-pound rows of each store account, before the running total."""
    moves = store_movements(transactions_between(ledger, start, end).where(F.col("value").isNotNull()), stores)
    return moves.select(
        "store",
        "seq",
        "direction",
        "_dir_rank",
        "date",
        "txn_code",
        "type",
        "txn_type",
        (whole_pounds("value") * F.col("_sign")).alias("value"),
    )


def final_total(account: DataFrame) -> DataFrame:
    """Closing figure of each store account.

    The last running total equals the sum of the account's values, so this
    is one aggregate with map-side combine over the account rows (with or
    without their running total) rather than a sort.
    """
    return account.groupBy("store").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("value").cast("long").alias("final_total")
    )


def _statement(
    rows: DataFrame,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
    in_pounds: bool = True,
    summary: DataFrame | None = None,
) -> DataFrame:
    amount = whole_pounds("value") if in_pounds else F.col("value")
    kept = rows.where(F.col("value").isNotNull()).select(*columns, amount.alias("amount"))
    return running_sum(kept, "amount", ["date", "seq"], partition_by, summary=summary)


def _selected_statement(
    ledger: DataFrame,
    role: str,
    chosen: Sequence[str],
    columns: Sequence[str],
    start: str,
    end: str,
    totals: DataFrame | None,
    partition_by: Sequence[str] = (),
    in_pounds: bool = True,
) -> DataFrame:
    """A statement of the rows whose column `role` has one of the chosen values."""
    rows = transactions_between(ledger.where(F.col(role).isin(list(chosen))), start, end)
    summary = None
    if totals is not None and covers(role, chosen):
        amount = F.col("pounds" if in_pounds else "pence")
        summary = summary_rows(transactions_between(totals, start, end), role, chosen, role, amount, "amount")
    return _statement(rows, columns, partition_by, in_pounds, summary)


def voucher_type_statement(
    ledger: DataFrame,
    types: Sequence[str] = ("Food",),
    start: str = config.REPORT_START,
    end: str = config.REPORT_END,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Transactions of the chosen voucher types with ONE running total across them."""
    return _selected_statement(ledger, "type", types, ["seq", *REPORT_COLUMNS], start, end, totals)


def transaction_type_statement(
    ledger: DataFrame,
    txn_types: Sequence[str] = ("Spend", "Refund"),
    start: str = config.REPORT_START,
    end: str = config.REPORT_END,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Transactions of the chosen transaction types with one running total across them."""
    return _selected_statement(ledger, "txn_type", txn_types, ["seq", *REPORT_COLUMNS], start, end, totals)


def recipient_statement(
    ledger: DataFrame,
    recipient: str,
    start: str = config.REPORT_START,
    end: str = config.REPORT_END,
    in_pounds: bool = True,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Everything one party received, in date order, with a running total (in pence unless `in_pounds`)."""
    return _selected_statement(ledger, "recipient", [recipient], LEDGER.fieldNames(), start, end, totals, in_pounds=in_pounds)


def sender_statement(
    ledger: DataFrame,
    sender: str,
    start: str = config.REPORT_START,
    end: str = config.REPORT_END,
    in_pounds: bool = True,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Everything one party sent, in date order, with a running total (in pence unless `in_pounds`)."""
    return _selected_statement(ledger, "sender", [sender], LEDGER.fieldNames(), start, end, totals, in_pounds=in_pounds)


def client_statements(
    ledger: DataFrame,
    non_clients: Sequence[str] = (*config.ACCOUNT_STORES, "Charis", "Unknown", config.HOUSE),
) -> DataFrame:
    """Every client's recipient statement at once, whatever the date, one running total per client.

    Clients are the non-null recipients that are not stores, `Unknown` or the
    house wallet.  The running total is computed per recipient in
    blocks, so a very active client is spread over many tasks.
    """
    rows = ledger.where(F.col("recipient").isNotNull() & ~F.col("recipient").isin(list(non_clients)))
    return _statement(rows, ["seq", *REPORT_COLUMNS], ["recipient"])


def sender_statements(
    ledger: DataFrame,
    senders: Sequence[str] = config.OUTFLOW_FUNDERS,
    start: str = config.REPORT_START,
    end: str = config.REPORT_END,
    totals: DataFrame | None = None,
) -> DataFrame:
    """The sender statement of every listed party at once, one running total each."""
    return _selected_statement(ledger, "sender", senders, ["seq", *REPORT_COLUMNS], start, end, totals, ["sender"])


def funding_statement(
    funding: DataFrame,
    funders: Sequence[str] = config.STATEMENT_FUNDERS,
    start: str = config.REPORT_START,
    end: str = config.REPORT_END,
) -> DataFrame:
    """Funding from the chosen funders with one running total in whole pounds."""
    rows = transactions_between(funding.where(F.col("funded_by").isin(list(funders))), start, end)
    return _statement(rows, ["seq", "date", "funded_by", "value"])


def store_receipts(
    ledger: DataFrame,
    store: str = "Papdale",
    start: str = config.REPORT_START,
    end: str = config.ACCOUNT_END,
) -> DataFrame:
    """Audit view of one store's receipts after name cleanup and code dedupe.

    The dedupe keeps the first row per code over the whole ledger, before the
    store filter, because a code's first row may belong to another party.
    """
    cleaned = ledger.select(
        "seq", "txn_code", "date", "sender", normalise_store("recipient").alias("recipient"), "type", "value"
    )
    firsts = first_per_key(cleaned, ["txn_code"])
    rows = transactions_between(firsts.where(F.col("recipient") == store), start, end)
    return _statement(rows, ["seq", "date", "txn_code", "sender", "type", "value"])
