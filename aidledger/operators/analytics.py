"""Spend analytics: the tables behind the public bar, box, scatter and
cumulative charts.

Charts get numbers, not raw rows: bars are group sums, the box plot is
quartiles and whiskers per month, the scatter is distinct points with a
count, and the cumulative curves have one end-of-day point per date.
Group sums keep a null group so that totals reconcile with the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidledger import config
from aidledger.functions import normalise_delivery, whole_pounds
from aidledger.schemas import TOTAL

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def store_spend(
    ledger: DataFrame, recipients: Sequence[str] = config.SPEND_RECIPIENTS, include_postcode: bool = True
) -> DataFrame:
    """The public spend view: rows received by a store or `Unknown`."""
    cols = [
        "seq",
        "date",
        "value",
        "recipient",
        "type",
        normalise_delivery("delivery_method").alias("delivery_method"),
    ]
    if include_postcode:
        cols.append("postcode")
    return ledger.where(F.col("recipient").isin(list(recipients))).select(*cols)


def client_awards(ledger: DataFrame, stores: Sequence[str] = config.CHART_STORES) -> DataFrame:
    """Rows whose recipient is not a store; null and `Unknown` recipients stay."""
    kept = ledger.where(F.col("recipient").isNull() | ~F.col("recipient").isin(list(stores)))
    return kept.select("seq", "date", "txn_code", "value", "recipient", "type", "delivery_method", "postcode")


def funder_outflows(ledger: DataFrame, funders: Sequence[str] = config.OUTFLOW_FUNDERS) -> DataFrame:
    """Rows sent by a funder, in the funding table's shape."""
    return ledger.where(F.col("sender").isin(list(funders))).select(
        "seq", "date", "value", F.col("sender").alias("funded_by")
    )


def _totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.sum("value").cast(TOTAL).alias("total_value")]


def spend_by(spend: DataFrame, x: str = "delivery_method") -> DataFrame:
    """Bar heights: total value by one column (null is its own bar)."""
    return spend.groupBy(x).agg(*_totals())


def spend_by_group(spend: DataFrame, x: str = "recipient", colour: str = "type") -> DataFrame:
    """Grouped bars: total value by `x`, split by `colour` (which may equal `x`)."""
    if x == colour:
        return spend.groupBy(x).agg(*_totals()).select(x, F.col(x).alias(f"{colour}_colour"), "n", "total_value")
    return spend.groupBy(x, colour).agg(*_totals())


def funding_by(funding: DataFrame, x: str = "funded_by") -> DataFrame:
    """Total funding by funder (aliases not merged) or by date."""
    return funding.groupBy(x).agg(*_totals())


def spend_by_month(spend: DataFrame, colour: str = "type") -> DataFrame:
    """Total value by month of year (years pooled), split by `colour`."""
    months = spend.where(F.col("date").isNotNull()).withColumn("month", F.month("date").cast("int"))
    return months.groupBy("month", colour).agg(*_totals())


def scatter_points(spend: DataFrame, x: str = "date", y: str = "value") -> DataFrame:
    """Distinct (x, y) points with the number of rows at each."""
    return spend.groupBy(x, y).agg(F.count(F.lit(1)).alias("n"))


def _monthly_values(spend: DataFrame) -> DataFrame:
    rows = spend.where(F.col("date").isNotNull() & F.col("value").isNotNull())
    return rows.select("seq", F.month("date").cast("int").alias("month"), "value")


def monthly_box_stats(spend: DataFrame) -> DataFrame:
    """Quartiles and whiskers of single spend values per month of year.

    Quartiles interpolate at 0-based position n*p - 0.5, clamped to
    [0, n-1] (1, 2, 3, 4, 5, 100 gives 2, 3.5 and 5).  Whiskers are the
    furthest values within 1.5 IQR of the quartiles.

    Exact ranks come from a compact table of (month, value, count) built with
    map-side combine: its size is bounded by the number of distinct amounts,
    not by the number of rows, so only that table is windowed per month.
    """
    values = _monthly_values(spend)
    counts = values.groupBy("month", "value").agg(F.count(F.lit(1)).alias("_k"))
    by_value = Window.partitionBy("month").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_upto", F.sum("_k").over(by_value)).withColumn(
        "_from", F.col("_upto") - F.col("_k")
    )
    sizes = counts.groupBy("month").agg(F.sum("_k").alias("n"))

    # Two 0-based positions (below and above h) per quartile and month.
    probes = []
    for name, p in QUARTILES:
        h = F.least(F.greatest(F.col("n") * F.lit(p) - F.lit(0.5), F.lit(0.0)), F.col("n") - F.lit(1))
        lo = F.floor(h).cast("long")
        hi = F.least(lo + 1, F.col("n") - 1)
        probes.append(
            sizes.select(
                "month",
                "n",
                F.lit(name).alias("_q"),
                (h - lo).alias("_frac"),
                F.array(lo, hi).alias("_pos"),
            )
        )
    probe = probes[0]
    for other in probes[1:]:
        probe = probe.unionByName(other)
    positions = probe.select(
        F.col("month").alias("_p_month"), "n", "_q", "_frac", F.posexplode("_pos").alias("_side", "_at")
    )

    # Each position falls in exactly one [from, upto) run of equal values.
    # At most 12 months x 6 positions: a bounded broadcast.
    located = ranked.join(
        F.broadcast(positions),
        (F.col("month") == F.col("_p_month")) & (F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_upto")),
    ).select("month", "n", "_q", "_frac", "_side", F.col("value").cast("double").alias("_v"))
    quart = located.groupBy("month", "n", "_q", "_frac").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi"),
    )
    interp = quart.select("month", "n", "_q", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("_x"))
    stats = interp.groupBy("month", "n").pivot("_q", [q for q, _ in QUARTILES]).agg(F.first("_x"))

    fences = stats.select(
        "month",
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_low_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_high_fence"),
    )
    dvalue = F.col("value").cast("double")
    fences = fences.withColumnRenamed("month", "_f_month")
    whiskers = (
        counts.join(F.broadcast(fences), F.col("month") == F.col("_f_month"))
        .groupBy("month", "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(dvalue >= F.col("_low_fence"), dvalue)).alias("lower_whisker"),
            F.max(F.when(dvalue <= F.col("_high_fence"), dvalue)).alias("upper_whisker"),
        )
    )
    return whiskers.select("month", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def monthly_outliers(spend: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Spend rows beyond 1.5 IQR of their month's quartiles (the box plot's points)."""
    stats = stats if stats is not None else monthly_box_stats(spend)
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select(
        "month", (F.col("q1") - 1.5 * iqr).alias("_low"), (F.col("q3") + 1.5 * iqr).alias("_high")
    )
    values = _monthly_values(spend)
    dvalue = F.col("value").cast("double")
    # One row per month of the year: a broadcast with a fixed bound.
    flagged = values.join(F.broadcast(fences), "month").where((dvalue < F.col("_low")) | (dvalue > F.col("_high")))
    return flagged.select("seq", "month", "value")


def daily_cumulative(rows: DataFrame) -> DataFrame:
    """One end-of-day point per date: that day's whole-pound total and the total to date.

    Values are truncated per row.  The window runs over the daily table,
    whose size is bounded by the calendar span, not over raw rows.
    """
    kept = rows.where(F.col("date").isNotNull() & F.col("value").isNotNull())
    daily = kept.groupBy("date").agg(F.sum(whole_pounds("value")).cast("long").alias("daily_total"))
    to_date = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_total", F.sum("daily_total").over(to_date).cast("long"))


def cumulative_funding(funding: DataFrame) -> DataFrame:
    """Funding received to date."""
    return daily_cumulative(funding)


def cumulative_awards(ledger: DataFrame, stores: Sequence[str] = config.CHART_STORES) -> DataFrame:
    """Awards made to date, over client awards."""
    return daily_cumulative(client_awards(ledger, stores))


def funding_vs_awards(funding: DataFrame, ledger: DataFrame, stores: Sequence[str] = config.CHART_STORES) -> DataFrame:
    """Both curves in one table; each series accumulates only its own rows."""
    funds = cumulative_funding(funding).select(F.lit("Funds").alias("series"), "*")
    awards = cumulative_awards(ledger, stores).select(F.lit("Awards").alias("series"), "*")
    return funds.unionByName(awards)


def tagged_flows(ledger: DataFrame, funding: DataFrame, stores: Sequence[str] = config.CHART_STORES) -> DataFrame:
    """Award and funding movements as labelled (date, whole-pound value) rows."""

    def tag(df: DataFrame, series: str) -> DataFrame:
        return df.where(F.col("value").isNotNull()).select(
            F.lit(series).alias("series"),
            F.col("seq").alias("source_seq"),
            "date",
            whole_pounds("value").alias("value"),
        )

    return tag(client_awards(ledger, stores), "Awards").unionByName(tag(funding, "Funds"))


def approx_monthly_quantiles(
    spend: DataFrame, percentiles: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of spend values per calendar month.

    `percentile_approx` keeps a mergeable sketch per group, so the work is
    one pass with map-side combine; rank error is about 1/accuracy of n.
    """
    named = {0.25: "q1", 0.5: "median", 0.75: "q3"}
    names = [named.get(p, f"p{round(p * 100):g}") for p in percentiles]
    rows = spend.where(F.col("date").isNotNull() & F.col("value").isNotNull())
    grouped = rows.groupBy(F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("value").cast("double"), list(percentiles), accuracy).alias("_q"),
    )
    return grouped.select("year", "month", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct_recipients(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct award recipients per calendar month (HyperLogLog++)."""
    rows = ledger.where((F.col("txn_type") == config.CREATE) & F.col("date").isNotNull())
    return rows.groupBy(F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("recipient", rsd).alias("distinct_recipients"),
    )
