"""Small builders and comparisons used across the tests."""

from __future__ import annotations

import collections
import datetime
import decimal
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from aidledger import schemas


def d(text: str | None) -> datetime.date | None:
    return None if text is None else datetime.date.fromisoformat(text)


def m(text: str | int | float | None) -> decimal.Decimal | None:
    return None if text is None else decimal.Decimal(str(text)).quantize(decimal.Decimal("0.01"))


def frame(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """A table with its declared schema from dicts (missing fields are null)."""
    schema = schemas.TABLES[table]
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)
