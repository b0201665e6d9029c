"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aidledger.session import run_dir

HELD_OUT_FOLDS = 5
# Texts that a Python task holds in decoded form at a time.
ROWS_AT_ONCE = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Cuts lineage, so that a lost executor costs one re-read and not the whole
    chain, and gives the planner the true size of the table.
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def without(frame: DataFrame, names: list[str]) -> DataFrame:
    """The frame less the columns that an operator is about to add (in any letter case)."""
    taken = {n.lower() for n in names}
    return frame.drop(*[c for c in frame.columns if c.lower() in taken])


def add_columns(
    frame: DataFrame,
    column: str,
    fields: list[StructField],
    prepare: Callable[[], Callable[[list], list[pa.Array]]],
) -> DataFrame:
    """Append columns computed from one column, Arrow batch by Arrow batch.

    `prepare` runs once per task and returns the function from a list of
    values to the new arrays.  Columns already called like a new one are
    replaced; all others pass through untouched.
    """
    source = without(frame, [f.name for f in fields])
    at = source.columns.index(column)
    schema = StructType(source.schema.fields + fields)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = prepare()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                added = apply(batch.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names)

    return source.mapInArrow(run, schema)


def held_out(doc_id) -> F.Column:
    """Whether a document belongs to the fold that no label is learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int, job: str) -> DataFrame:
    """Texts with a 0/1 label to learn from: at most `per_class` documents of each.

    The ids are drawn by their hash, so the draw does not depend on file order.
    Held-out documents, null labels and null ids are left out, and a text that
    occurs several times counts once.  Only the drawn ids are broadcast.
    """
    spark = documents.sparkSession
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    drawn = [
        row
        for value in (0, 1)
        for row in known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).collect()
    ]
    ids = spark.createDataFrame(drawn, known.schema)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(ids), "doc_id")
    return stored(rows.groupBy("text").agg(F.max("label").alias("label")), job)


class Memo(dict):
    """Results by key, computed on first use; emptied when full so that memory stays bounded."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
