"""Order-dependent building blocks that stay balanced under skew.

A plain `Window.partitionBy(key).orderBy(...)` sends every row of a key to
one task, and a window with no partition key sends the whole input to one
task.  Statements accumulate over two or three stores, or over no key at
all, so that plan does not scale.  `running_sum` instead cuts each key into
cells: one per date, split further into blocks of the arrival number.  Rows
accumulate within their cell, totals per cell give each cell its starting
offset, and offset plus local sum is the running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrival numbers per block: bounds the rows that one window sorts.
BLOCK = 1 << 20

_VALUE = "_value"
_KEY = "_key"
_PERIOD = "_period"
_BLOCK = "_block"
_TOTAL = "_cell_total"
_BEFORE = "_before"


def _cells(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str], sequence: str, block: int) -> DataFrame:
    """Mark each row with its key, its period (the order columns before `sequence`) and its block of arrivals.

    Key and period are structs: a struct is never null and compares null
    fields as equal, so nulls form one group and joins on them are plain
    equi-joins.
    """
    periods = order_by[: list(order_by).index(sequence)]
    return df.withColumns(
        {
            _KEY: F.struct(*[F.col(k) for k in partition_by]) if partition_by else F.struct(F.lit(0)),
            _PERIOD: F.struct(*[F.col(c) for c in periods]) if periods else F.struct(F.lit(0)),
            _BLOCK: F.coalesce(F.floor(F.col(sequence) / block), F.lit(-1)),
        }
    )


def running_sum(
    df: DataFrame,
    value: str | Column,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    out: str = "cumulative_total",
    sequence: str = "seq",
    block: int = BLOCK,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Append `out` = sum of `value` over all earlier rows of the same
    partition key plus this row, in `order_by` order.

    `order_by` must be a total order within a key and contain `sequence`, a
    (nearly) unique number such as seq.  Null values add nothing.  The rows are
    shuffled once; no task holds more of them than one block of one date,
    however hot a key is.  Each cell starts from the totals of the cells before
    it.  These come from a first pass over `df`, or from `summary`: fewer rows
    with the same columns whose values add up to those of `df` in every cell.
    Then `df` is read only once.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    staged = _cells(df.withColumn(_VALUE, value_col), order_by, partition_by, sequence, block)

    cell = [_KEY, _PERIOD, _BLOCK]
    summed = staged if summary is None else _cells(summary.withColumn(_VALUE, value_col), order_by, partition_by, sequence, block)
    totals = summed.groupBy(*cell).agg(F.sum(_VALUE).alias(_TOTAL))
    # One row per date and block, so a key has few of them however many rows it has.
    earlier = Window.partitionBy(_KEY).orderBy(_PERIOD, _BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*cell, F.coalesce(F.sum(_TOTAL).over(earlier), F.lit(0)).alias(_BEFORE))

    within = Window.partitionBy(*cell).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn(_TOTAL, F.coalesce(F.sum(_VALUE).over(within), F.lit(0)))
    return local.join(before, cell).select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col(_TOTAL) + F.col(_BEFORE)).alias(out),
    )


def row_number_by(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    out: str = "rank",
    sequence: str = "seq",
    block: int = BLOCK,
) -> DataFrame:
    """1-based position of each row within its key in `order_by` order.

    The same as `row_number()` over a window, computed as a running count so
    that a key holding most of the rows is still spread over many tasks.
    """
    return running_sum(df, F.lit(1).cast("long"), order_by, partition_by, out, sequence, block)


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "seq") -> DataFrame:
    """The row with the lowest `order_col` for each key; null keys form one group.

    `order_col` must be unique and never null.  First the lowest number of each key is found
    by a hash aggregate over two columns, which combines on the map side; then
    the rows with these numbers are picked.  Wide rows are never sorted or
    carried through an aggregate.
    """
    lowest = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.min(order_col).alias("_lowest")).select("_lowest")
    return df.join(lowest, df[order_col] == lowest["_lowest"], "left_semi")
