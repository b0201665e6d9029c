"""Feeds and ledger side by side, and money followed from award to spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.operators.audits import spend_rows
from aidledger.operators.lookups import codes_held
from aidledger.operators.ordering import row_number_by, running_sum
from aidledger.schemas import LEDGER, MONEY

# Pence per stretch of a client's money within which awards and spends are compared.
STRETCH = 25_600


def full_history_ledger(ledger: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """The ledger and, below it, the feed rows whose code it does not hold, with their source."""
    held = codes_held(ledger, feed_rows)
    new = feed_rows.join(held, feed_rows["txn_code"] == held["_held"], "left_anti")
    stacked = [rows.select(F.lit(source).alias("source"), *LEDGER.fieldNames()) for source, rows in (("ledger", ledger), ("feeds", new))]
    return stacked[0].unionByName(stacked[1])


def reconcile_feeds(
    ledger: DataFrame, feed_rows: DataFrame, compared: Sequence[str] = ("date", "sender", "recipient", "type", "value")
) -> DataFrame:
    """Pair feed rows with the ledger rows imported from them, and list what differs.

    The k-th feed row of a code belongs to the k-th ledger row of that code; rows
    without a code have no partner.  Only ledger rows without a transaction
    type come from feeds.
    """

    def numbered(rows: DataFrame, side: str) -> DataFrame:
        coded = row_number_by(rows.where(F.col("txn_code").isNotNull()).select("txn_code", "seq", *compared), ["txn_code"], ["seq"], out="_kth")
        return coded.select("txn_code", "_kth", *[F.col(c).alias(f"{side}_{c}") for c in ("seq", *compared)])

    imported = ledger.where(F.col("txn_type").isNull())
    paired = numbered(feed_rows, "feed").join(numbered(imported, "ledger"), ["txn_code", "_kth"], "full")
    both = F.col("feed_seq").isNotNull() & F.col("ledger_seq").isNotNull()
    differs = [F.when(both & ~F.col(f"feed_{c}").eqNullSafe(F.col(f"ledger_{c}")), F.lit(c)) for c in compared]
    alone = [
        rows.where(F.col("txn_code").isNull()).select("txn_code", F.col("seq").alias(f"{side}_seq"), F.col("value").alias(f"{side}_value"))
        for side, rows in (("feed", feed_rows), ("ledger", imported))
    ]
    listed = paired.select("txn_code", "feed_seq", "ledger_seq", "feed_value", "ledger_value", F.array_compact(F.array(*differs)).alias("differences"))
    every = listed.unionByName(alone[0], True).unionByName(alone[1], True)
    status = (
        F.when(F.col("ledger_seq").isNull(), "only_feed")
        .when(F.col("feed_seq").isNull(), "only_ledger")
        .when(F.size("differences") > 0, "differs")
        .otherwise("agrees")
    )
    found = F.coalesce("differences", F.array().cast("array<string>")).alias("differences")
    return every.select("txn_code", "feed_seq", "ledger_seq", "feed_value", "ledger_value", status.alias("status"), found)


def trace_awards(ledger: DataFrame) -> DataFrame:
    """Which award paid for which spend of a client, penny by penny, first in, first out.

    A client's awards of one type lie end to end on a line, as do its spends, and
    money is shared where the two overlap.  The lines are cut into stretches, so
    a client with a long history is spread over many tasks and no row meets all others.
    What has no counterpart is listed with the other side null.
    """
    is_spend = spend_rows(ledger)
    rows = ledger.where(F.col("value") > 0).select(
        "seq", "date", "type", "sender", "recipient", is_spend.alias("_spend"),
        F.when(is_spend, F.col("sender")).otherwise(F.col("recipient")).alias("client"),
        F.col("date").isNull().alias("_undated"), (F.col("value") * 100).cast("long").alias("_pence"),
    )
    known = rows.where(F.col("client").isNotNull())
    lines = running_sum(known, "_pence", ["_undated", "date", "seq"], ["client", "type", "_spend"], out="_end")
    # Read by both sides of the comparison and by the rests.
    lines = lines.withColumn("_start", F.col("_end") - F.col("_pence")).checkpoint()

    def side(spend: bool, name: str, party: str) -> DataFrame:
        own = lines.where(F.col("_spend") == spend)
        return own.select(
            "client", F.col("type"), F.col("seq").alias(f"{name}_seq"), F.col(party), F.col("date").alias(f"_{name}_date"),
            F.col("_start").alias(f"_{name}_start"), F.col("_end").alias(f"_{name}_end"),
        )

    awards = side(False, "award", "sender").withColumnRenamed("sender", "funder")
    spends = side(True, "spend", "recipient").withColumnRenamed("recipient", "store")

    def cut(rows: DataFrame, name: str) -> DataFrame:
        first, last = (F.floor(x / STRETCH) for x in (F.col(f"_{name}_start"), F.col(f"_{name}_end") - 1))
        return rows.withColumns({"_stretch": F.explode(F.sequence(first, last)), "_type": F.struct("type")})

    a, s = cut(awards, "award"), cut(spends, "spend").drop("type")
    start, end = F.greatest("_award_start", "_spend_start"), F.least("_award_end", "_spend_end")
    # Both rows can meet in several stretches; the one where the overlap begins counts.
    shared = a.join(s, ["client", "_type", "_stretch"]).where((start < end) & (F.floor(start / STRETCH) == F.col("_stretch")))
    matched = shared.select(
        "client", "type", "award_seq", "funder", "spend_seq", "store", _money(end - start), F.datediff("_spend_date", "_award_date").alias("days_until_used")
    )

    totals = lines.groupBy("client", F.struct("type").alias("_type"), (~F.col("_spend")).alias("_other")).agg(F.max("_end").alias("_covered"))
    rest = (
        lines.withColumns({"_type": F.struct("type"), "_other": F.col("_spend")})
        .join(totals, ["client", "_type", "_other"], "left")
        .withColumn("_rest", F.col("_end") - F.greatest(F.col("_start"), F.coalesce("_covered", F.lit(0))))
        .where(F.col("_rest") > 0)
    )
    columns = ("client", "type", "_spend", "seq", "sender", "recipient")
    unmatched = rest.select(*columns, "_rest").unionByName(rows.where(F.col("client").isNull()).select(*columns, F.col("_pence").alias("_rest")))
    award, spend = ~F.col("_spend"), F.col("_spend")
    return matched.unionByName(
        unmatched.select(
            "client", "type",
            F.when(award, F.col("seq")).alias("award_seq"), F.when(award, F.col("sender")).alias("funder"),
            F.when(spend, F.col("seq")).alias("spend_seq"), F.when(spend, F.col("recipient")).alias("store"),
            _money(F.col("_rest")), F.lit(None).cast("int").alias("days_until_used"),
        )
    )


def _money(pence: Column) -> Column:
    return (pence.cast("decimal(20,0)") / 100).cast(MONEY).alias("amount")
