"""Data-quality audits and ledger totals read by staff.

Audits on codes and dates see the ledger as stored; the spend total and the
store receipts see it after name cleanup and code dedupe.  Every aggregate
here is a single `groupBy().agg()` with map-side combine, so a hot key
costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidledger import config
from aidledger.functions import (
    days_between,
    format_day_first,
    format_month_first,
    normalise_delivery,
    normalise_funder,
    normalise_store,
    parse_feed_date,
    whole_pounds,
)
from aidledger.operators.ordering import BLOCK, first_per_key, row_number_by
from aidledger.schemas import TOTAL


def _ordered_dates(fmt: Callable[[Column], Column]) -> Column:
    """The group's dates in seq order as text; a null date is a null element.

    The list is as long as the group: pass hot parties (stores) as `exclude`
    where a list per party would be too long to hold in one row.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col("seq"), F.col("date"))))
    return F.transform(pairs, lambda p: fmt(p["date"]))


def issue_counts(ledger: DataFrame, min_count: int = 2) -> DataFrame:
    """Coded transactions per recipient, for recipients with at least `min_count`."""
    counts = ledger.where(F.col("recipient").isNotNull()).groupBy("recipient").agg(
        F.count("txn_code").alias("number_issued")
    )
    return counts.where(F.col("number_issued") >= min_count)


def recipient_totals(ledger: DataFrame) -> DataFrame:
    """Total value per recipient, truncated to whole pounds after summing."""
    return ledger.where(F.col("recipient").isNotNull()).groupBy("recipient").agg(
        whole_pounds(F.coalesce(F.sum("value"), F.lit(0))).alias("total_value")
    )


def date_lists(ledger: DataFrame, key: str = "sender", month_first: bool = False) -> DataFrame:
    """For each non-null `key`, its row count and dates in seq order."""
    fmt = format_month_first if month_first else format_day_first
    return ledger.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), _ordered_dates(fmt).alias("dates")
    )


def date_positions(ledger: DataFrame, key: str = "recipient", month_first: bool = False) -> DataFrame:
    """The long form of a dates list: (key, position, date) for every row.

    Position is the row's 1-based place among its key's rows in seq order,
    numbered block by block, so even a store's whole history is spread
    over many tasks; the list form (`date_lists`) must hold it in one row.
    """
    fmt = format_month_first if month_first else format_day_first
    rows = ledger.where(F.col(key).isNotNull()).select(key, "seq", "date")
    numbered = row_number_by(rows, [key], ["seq"], out="position")
    return numbered.select(key, "position", fmt("date").alias("date"))


def repeat_clients(ledger: DataFrame, min_count: int = 2, exclude: Sequence[str] = ()) -> DataFrame:
    """Parties issued at least `min_count` coded transactions.

    number_issued counts non-null codes; total_value sums every row's value
    and truncates after summing; dates lists every row (month first).  One
    aggregate replaces the three group-bys and two joins of a naive plan.
    """
    rows = ledger.where(F.col("recipient").isNotNull())
    if exclude:
        rows = rows.where(~F.col("recipient").isin(list(exclude)))
    grouped = rows.groupBy("recipient").agg(
        F.count("txn_code").alias("number_issued"),
        whole_pounds(F.coalesce(F.sum("value"), F.lit(0))).alias("total_value"),
        _ordered_dates(format_month_first).alias("dates"),
    )
    return grouped.where(F.col("number_issued") >= min_count)


def duplicate_codes(ledger: DataFrame, min_count: int = 2) -> DataFrame:
    """Non-null codes used on at least `min_count` rows, with their dates (day first)."""
    grouped = ledger.where(F.col("txn_code").isNotNull()).groupBy("txn_code").agg(
        F.count(F.lit(1)).alias("count"), _ordered_dates(format_day_first).alias("dates")
    )
    return grouped.where(F.col("count") >= min_count)


def missing_dates(ledger: DataFrame) -> DataFrame:
    """Undated rows, before any cleanup or dedupe."""
    return ledger.where(F.col("date").isNull()).select("seq", "recipient", "value", "type", "txn_code")


def normalise_ledger(ledger: DataFrame) -> DataFrame:
    """Fold store, funder and delivery spellings with the fixed alias lists."""
    return ledger.withColumns(
        {
            "sender": normalise_funder(normalise_store("sender")),
            "recipient": normalise_store("recipient"),
            "delivery_method": normalise_delivery("delivery_method"),
        }
    ).select(*ledger.columns)


def spend_rows(ledger: DataFrame) -> Column:
    """Client-to-store legs: 'Spend' rows and feed legs whose code ends in _1."""
    return F.coalesce(F.col("txn_type") == "Spend", F.lit(False)) | F.coalesce(
        F.col("txn_code").endswith(config.SPEND_LEG_SUFFIX), F.lit(False)
    )


def unknown_stores(ledger: DataFrame, stores: Sequence[str] = config.ACCOUNT_STORES) -> DataFrame:
    """Spend rows whose recipient is still not a known store after name cleanup."""
    cleaned = ledger.where(spend_rows(ledger)).withColumn("recipient", normalise_store("recipient"))
    kept = cleaned.where(F.col("recipient").isNull() | ~F.col("recipient").isin(list(stores)))
    return kept.select("seq", "txn_code", "date", "sender", "recipient", "value")


def dedupe_transactions(ledger: DataFrame) -> DataFrame:
    """The lowest-seq row per code; all null codes count as one code."""
    return first_per_key(ledger, ["txn_code"])


def total_spend(ledger: DataFrame) -> DataFrame:
    """Sum of values plus sum of admin costs over the deduplicated ledger.

    Both legs of a feed voucher count, as in the original report.
    """
    # One min_by per plain column: these stay in a hash aggregate, a struct would force sorting.
    firsts = ledger.groupBy("txn_code").agg(
        F.min_by("value", "seq").alias("value"), F.min_by("admin_cost", "seq").alias("admin_cost")
    )
    return firsts.agg(
        (F.coalesce(F.sum("value"), F.lit(0)) + F.coalesce(F.sum("admin_cost"), F.lit(0)))
        .cast(TOTAL)
        .alias("total_spend")
    )


def total_income(funding: DataFrame) -> DataFrame:
    """Funding received in whole pounds, truncated per row."""
    return funding.where(F.col("value").isNotNull()).agg(
        F.coalesce(F.sum(whole_pounds("value")), F.lit(0)).cast("long").alias("total_income")
    )


def net_balance(income: DataFrame, spend: DataFrame) -> DataFrame:
    """Income minus spend, rounded half-to-even to pence; one row."""
    both = income.select("total_income", spend.select("total_spend").scalar().alias("total_spend"))
    return both.select(
        "total_income",
        "total_spend",
        F.bround(F.col("total_income").cast(TOTAL) - F.col("total_spend"), 2).cast(TOTAL).alias("net_balance"),
    )


def distinct_values(ledger: DataFrame, columns: Sequence[str] = ("type", "txn_type", "sender")) -> DataFrame:
    """Distinct values per column in first-seen order, null counted as a value.

    One scan emits a (column, value) pair per row and column, and one
    aggregate keeps the smallest seq of each.  Senders are as many as
    clients, so the position is a running count over blocks rather
    than a single-task window.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    firsts = (
        ledger.select("seq", F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.min("seq").alias("first_seq"))
    )
    ranked = row_number_by(firsts, ["column_name"], ["first_seq"], out="position", sequence="first_seq")
    return ranked.select("column_name", "value", "first_seq", F.col("position").cast("int").alias("position"))


def party_flows(ledger: DataFrame) -> DataFrame:
    """Per party: count and exact value received and sent, net, first and last date."""
    roles = F.array(
        F.struct(F.col("recipient").alias("party"), F.lit(True).alias("_in")),
        F.struct(F.col("sender").alias("party"), F.lit(False).alias("_in")),
    )
    legs = ledger.select("date", "value", F.inline(roles)).where(F.col("party").isNotNull())
    zero = F.lit(0).cast(TOTAL)
    grouped = legs.groupBy("party").agg(
        F.count(F.when(F.col("_in"), F.lit(1))).alias("n_received"),
        F.coalesce(F.sum(F.when(F.col("_in"), F.col("value"))).cast(TOTAL), zero).alias("received"),
        F.count(F.when(~F.col("_in"), F.lit(1))).alias("n_sent"),
        F.coalesce(F.sum(F.when(~F.col("_in"), F.col("value"))).cast(TOTAL), zero).alias("sent"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return grouped.select(
        "party",
        "n_received",
        "received",
        "n_sent",
        "sent",
        (F.col("received") - F.col("sent")).cast(TOTAL).alias("net"),
        "first_date",
        "last_date",
    )


def used_before_allocated(feed: DataFrame) -> DataFrame:
    """Vouchers recorded as collected before they were allocated."""
    parsed = feed.select(
        "seq",
        "voucher_code",
        parse_feed_date("date_allocated").alias("date_allocated"),
        parse_feed_date("date_collected").alias("date_collected"),
        "urn",
        "store",
    )
    days = days_between("date_allocated", "date_collected")
    return parsed.where(days < 0).select(
        "seq", "voucher_code", "date_allocated", "date_collected", days.alias("days_until_used"), "urn", "store"
    )


def ranked_dates(ledger: DataFrame, min_count: int = 2) -> DataFrame:
    """Every date of repeat clients, repeated codes and senders, with the rank of their group.

    A group's rank is 1 plus the number of groups in its list with a larger
    count; ranks are found over the few distinct counts, not over the groups.
    Most codes are used once, so these leave first.  The other rows are then shuffled
    once, by group and block of arrivals: counts per block give each block its first position
    and each group its count.
    """

    def listed(name: str, column: str, counted: Column) -> Column:
        return F.struct(F.lit(name).alias("list"), F.col(column).alias("item"), counted.cast("long").alias("_counted"))

    parties = F.array(listed("repeat_clients", "recipient", F.col("txn_code").isNotNull()), listed("senders", "sender", F.lit(1)))
    coded = ledger.where(F.col("txn_code").isNotNull()).select("seq", "date", F.inline(F.array(listed("duplicate_codes", "txn_code", F.lit(1)))))
    repeated = coded.groupBy("item").count().where(F.col("count") >= min_count).select("item")
    rows = (
        ledger.select("seq", "date", F.inline(parties))
        .where(F.col("item").isNotNull())
        .unionByName(coded.join(repeated, "item", "left_semi").checkpoint())
        .withColumn("_block", F.coalesce(F.floor(F.col("seq") / BLOCK), F.lit(-1)))
    )
    least = F.when(F.col("list") == "senders", 1).otherwise(min_count)
    group, cell = ["list", "item"], ["list", "item", "_block"]
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # Read by the ranks and by the numbering: counted once.
    cells = (
        rows.groupBy(*cell)
        .agg(F.sum("_counted").alias("_counted"), F.count(F.lit(1)).alias("_rows"))
        .select(*cell, F.sum("_counted").over(Window.partitionBy(*group)).alias("n"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
        .where(F.col("n") >= least)
        .checkpoint()
    )
    larger = Window.partitionBy("list").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    # Only the first block of a group has nothing before it.
    ranks = cells.where(F.col("_before") == 0).groupBy("list", "n").agg(F.count(F.lit(1)).alias("_groups")).select(
        "list", "n", (1 + F.coalesce(F.sum("_groups").over(larger), F.lit(0))).alias("rank")
    )
    within = F.row_number().over(Window.partitionBy(*cell).orderBy("seq"))
    numbered = rows.drop("_counted").withColumn("_within", within).join(cells, cell)
    return numbered.join(F.broadcast(ranks), ["list", "n"]).select(
        "list", "rank", "item", "n", (F.col("_before") + F.col("_within")).alias("position"), "seq", "date"
    )


def donation_balance_check(wallets: DataFrame, donations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Balance of each funder wallet, what it was given, what it sent, and the difference."""
    funders = (
        wallets.where(F.col("urn").isNotNull()).groupBy("urn").agg(F.min_by("balance", "seq").alias("balance")).where(F.col("balance").isNotNull())
    )

    def summed(rows: DataFrame, party: str, total: str, count: str) -> DataFrame:
        return rows.groupBy(F.col(party).alias("urn")).agg(
            F.coalesce(F.sum("value"), F.lit(0)).cast(TOTAL).alias(total), F.count(F.lit(1)).alias(count)
        )

    joined = funders.join(summed(donations, "funded_by", "donated", "n_donations"), "urn", "left").join(
        summed(ledger, "sender", "sent", "n_sent"), "urn", "left"
    )
    filled = joined.withColumns(
        {c: F.coalesce(c, F.lit(0)).cast(kind) for c, kind in (("donated", TOTAL), ("sent", TOTAL), ("n_donations", "long"), ("n_sent", "long"))}
    )
    expected = (F.col("donated") - F.col("sent")).cast(TOTAL)
    return filled.select(
        "urn", "balance", "n_donations", "donated", "n_sent", "sent", expected.alias("expected_balance"),
        (F.col("balance") - expected).cast(TOTAL).alias("difference"),
    )
