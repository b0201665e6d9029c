"""Figures that leave the house: reports to funders, and open data on spending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidledger import config
from aidledger.functions import normalise_funder
from aidledger.schemas import TOTAL


def funder_report(donations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per funder and month: opening balance, donations, awards, clients helped and closing balance.

    Months without any movement are listed too, from a funder's first to its last.
    """
    month = F.trunc("date", "month").cast("date").alias("month")
    given = donations.select(normalise_funder("funded_by").alias("funder"), month, "value")
    awards = ledger.select(normalise_funder("sender").alias("funder"), month, "value", "recipient")
    complete = F.col("month").isNotNull() & F.col("value").isNotNull()
    awards = awards.where(complete).join(given.select("funder").distinct(), "funder", "left_semi")
    # Summed per recipient first, so a month's clients are counted without gathering them.
    per_client = awards.groupBy("funder", "month", "recipient").agg(F.count("*").alias("n_awards"), F.sum("value").alias("awarded"))
    moves = (
        given.where(complete).groupBy("funder", "month").agg(F.count("*").alias("n_donations"), F.sum("value").alias("donated"))
        .unionByName(
            per_client.groupBy("funder", "month").agg(F.sum("n_awards").alias("n_awards"), F.sum("awarded").alias("awarded"), F.count("recipient").alias("clients")),
            True,
        )
    )
    span = moves.groupBy("funder").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.select("funder", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.partitionBy("funder").orderBy("month")
    filled = months.unionByName(moves, True).groupBy("funder", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_donations", "n_awards", "clients")],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL).alias(c) for c in ("donated", "awarded")],
    )
    closing = F.sum(F.col("donated") - F.col("awarded")).over(so_far)
    return filled.select(
        "funder", "month", (closing - F.col("donated") + F.col("awarded")).cast(TOTAL).alias("opening_balance"),
        "n_donations", "donated", "n_awards", "awarded", "clients", closing.cast(TOTAL).alias("closing_balance"),
    )


def public_spend_release(ledger: DataFrame, recipients: Sequence[str] = config.SPEND_RECIPIENTS, least: int = 5) -> DataFrame:
    """Monthly store spend by type and postcode area, with no figure about fewer than `least` clients.

    Small areas are added up under a null area; where that still has too few clients, it is left out.
    """
    area = F.upper(F.substring_index(F.trim("postcode"), " ", 1))
    rows = ledger.where(F.col("recipient").isin(list(recipients)) & F.col("date").isNotNull() & F.col("value").isNotNull()).select(
        F.trunc("date", "month").cast("date").alias("month"), "recipient", "type", F.when(area != "", area).alias("area"), "sender", "value"
    )

    def summed(per_client: DataFrame) -> DataFrame:
        groups = per_client.groupBy("month", "recipient", "type", "area").agg(
            F.count_distinct("sender").alias("clients"), F.sum("n").alias("n"), F.sum("total").cast(TOTAL).alias("total")
        )
        return groups.select("month", "recipient", "type", "area", "clients", "n", "total")

    per_client = rows.groupBy("month", "recipient", "type", "area", "sender").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    keys = ["month", "recipient", "type", "area"]
    large = summed(per_client).where((F.col("clients") >= least) & F.col("area").isNotNull()).select(*[F.col(k).alias(f"_{k}") for k in keys])
    known = per_client.join(large, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
    return summed(known.withColumn("area", F.col("_area")).drop(*large.columns)).where(F.col("clients") >= least)
