"""Readers for the ledger, wallets, donations, feeds and request tables.

Each reader takes a path and a format (parquet, json lines or csv), maps the
application's raw field names to our column names, ignores extra fields and
converts every column to its declared type.  A value that does not fit its
type becomes null instead of failing the load.
"""

from __future__ import annotations

import json
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidledger import schemas

FORMATS = ("parquet", "json", "csv")


def json_fields(lines: DataFrame, table: str) -> DataFrame:
    """JSON lines as text columns, one for each field name that the table's files may use.

    Field names match exactly, nothing is inferred, and a line that is not an
    object has only nulls.
    """
    names = schemas.RAW_NAMES.get(table, {})
    fields = F.from_json("value", "map<string,string>")
    parsed = lines.select(fields.alias("_fields"))
    return parsed.select(
        *[
            F.coalesce(*[F.col("_fields")[n] for n in (column, *(raw for raw, c in names.items() if c == column))]).alias(column)
            for column in schemas.TABLES[table].fieldNames()
        ]
    )


def _load(spark: SparkSession, path: str, fmt: str, table: str, multi_line: bool = False) -> DataFrame:
    """All columns of all files, also those that only some files have.

    CSV files are cut into splits, which quoted line breaks do not survive;
    `multi_line` reads such files whole.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    if fmt == "json":
        return json_fields(spark.read.text(path), table)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", multi_line)
        return reader.load(path)
    return parquet_files(spark, path, schemas.TABLES[table], schemas.RAW_NAMES.get(table))


def parquet_files(spark: SparkSession, path: str, schema: T.StructType, raw_names: dict[str, str] | None = None) -> DataFrame:
    """Parquet files whose fields differ, also in type, as one frame of the declared columns.

    Most tables have one type for each field, and their files are read together.
    Otherwise the files are halved until each group agrees; groups are converted
    one by one and then stacked, those of equal types together.
    """
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    waiting = [sorted(spark.read.schema(schema).parquet(path).inputFiles())]
    alike: dict[str, list[str]] = {}
    while waiting:
        files = waiting.pop()
        try:
            found = spark.read.option("mergeSchema", True).parquet(*files).schema
        except (PySparkException, Py4JJavaError) as error:
            if len(files) == 1 or "CANNOT_MERGE" not in str(error):
                raise
            waiting += [files[: len(files) // 2], files[len(files) // 2 :]]
        else:
            alike.setdefault(found.json(), []).extend(files)
    groups = [conform(spark.read.schema(T.StructType.fromJson(json.loads(kind))).parquet(*files), schema, raw_names) for kind, files in alike.items()]
    return reduce(DataFrame.unionByName, groups)


def conform(raw: DataFrame, schema: T.StructType, raw_names: dict[str, str] | None = None) -> DataFrame:
    """Select the declared columns from `raw`, renaming and converting them.

    Several raw fields may feed one column (a legacy spelling next to the
    current one); the first non-null wins.  Missing columns are null.
    """
    sources: dict[str, list[str]] = {}
    for name in raw.columns:
        target = name if name in schema.fieldNames() else (raw_names or {}).get(name)
        if target is not None:
            sources.setdefault(target, []).append(name)
    dtypes = dict(raw.dtypes)
    cols: list[Column] = []
    for field in schema.fields:
        candidates = []
        for name in sources.get(field.name, []):
            c = F.col(f"`{name}`")
            if dtypes[name] != field.dataType.simpleString():
                c = c.try_cast(field.dataType)
            candidates.append(c)
        if not candidates:
            expr = F.lit(None).cast(field.dataType)
        elif len(candidates) == 1:
            expr = candidates[0]
        else:
            expr = F.coalesce(*candidates)
        cols.append(expr.alias(field.name))
    return raw.select(cols)


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return conform(_load(spark, path, fmt, table, multi_line), schemas.TABLES[table], schemas.RAW_NAMES.get(table))


def read_ledger(spark: SparkSession, path: str, fmt: str = "parquet", fill_admin_cost: bool = False) -> DataFrame:
    """The typed ledger as stored; with `fill_admin_cost` a missing admin cost becomes 0.00."""
    ledger = read_table(spark, path, "ledger", fmt)
    if fill_admin_cost:
        ledger = ledger.withColumn(
            "admin_cost", F.coalesce(F.col("admin_cost"), F.lit(0).cast(schemas.MONEY))
        )
    return ledger


def wallet_shape(wallets: DataFrame) -> Column:
    """'client' with a username, else 'funder' with a single balance, else 'legacy'."""
    return (
        F.when(F.col("username").isNotNull(), F.lit("client"))
        .when(F.col("balance").isNotNull(), F.lit("funder"))
        .otherwise(F.lit("legacy"))
    )


def read_wallets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All three wallet shapes under one superset schema, with the shape named."""
    wallets = read_table(spark, path, "wallets", fmt)
    return wallets.withColumn("shape", wallet_shape(wallets))


def read_donations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "donations", fmt)


def read_voucher_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "voucher_feed", fmt)


def read_provider_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "provider_feed", fmt)


def read_referral_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "referral_feed", fmt)
