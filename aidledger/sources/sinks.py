"""Writers: CSV reports, tables and small files."""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_ready(df: DataFrame) -> DataFrame:
    """Render array columns as text so the frame can be written as CSV."""
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.ArrayType):
            c = F.concat(F.lit("["), F.array_join(c.cast("array<string>"), ", ", "null"), F.lit("]"))
        cols.append(c.alias(field.name))
    return df.select(cols)


def export_csv(df: DataFrame, path: str, order_by: Iterable[str | Column] = ()) -> str:
    """Write a report as UTF-8 CSV with a header, globally ordered by `order_by`.

    The path must not exist yet; part files are numbered in sort order.
    """
    out = csv_ready(df)
    order = list(order_by)
    if order:
        out = out.orderBy(*order)
    (
        out.write.option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .mode("errorifexists")
        .csv(path)
    )
    return path


def export_csv_per_key(df: DataFrame, path: str, key: str, order_by: Iterable[str] = ()) -> str:
    """Write one CSV folder per value of `key`, rows ordered within it.

    Rows are range-partitioned on (key, order) first, so a large key is
    written by several tasks as ordered part files.  Every key value costs
    at least one file: meant for tens of thousands of keys, not millions.
    """
    order = list(order_by)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        csv_ready(df)
        .repartitionByRange(n, key, *order)
        .sortWithinPartitions(key, *order)
        .write.option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .partitionBy(key)
        .mode("errorifexists")
        .csv(path)
    )
    return path


def write_ledger(df: DataFrame, path: str, by_date_folders: bool = False, mode: str = "errorifexists") -> str:
    """Write ledger rows clustered by business date.

    Rows are range-partitioned on (date, seq) and sorted inside each file, so
    every file covers its own run of days and the Parquet min/max statistics
    let date filters skip whole files and row groups; a day with very many
    rows is split over several files instead of one task.  With
    `by_date_folders` the table is also partitioned into one folder per
    date, so date filters prune folders without opening any file -- the
    layout for very large ledgers, too many small folders for small ones.
    """
    clustered = df.repartitionByRange("date", "seq").sortWithinPartitions("date", "seq").write.mode(mode)
    if by_date_folders:
        clustered = clustered.partitionBy("date")
    clustered.parquet(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None) -> str:
    """Write a table snapshot (or append to one with mode='append') as Parquet, optionally in one folder per value of a column."""
    if partition_by:
        df.repartition(partition_by).write.mode(mode).partitionBy(partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file; false, and nothing written, if it exists already."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    try:
        stream = fs.create(hpath, False)
    except Py4JJavaError as error:
        if fs.exists(hpath):
            return False
        raise error
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return True


def read_file(spark: SparkSession, path: str) -> str:
    """Content of a small file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        java = spark.sparkContext._jvm.java.io
        reader = java.BufferedReader(java.InputStreamReader(stream, "UTF-8"))
        return "\n".join(iter(reader.readLine, None))
    finally:
        stream.close()


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, hdir = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hdir)] if fs.exists(hdir) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in the same run."""
    fs, hdir = _fs(spark, path)
    fs.delete(hdir, True)
