"""Tables kept as numbered versions, so that runs build on each other and none is lost.

A version is one small JSON file.  It names the version it builds on and lists,
for every table, the Parquet folders that hold its rows.  New rows are one more
folder; nothing stored is ever rewritten in place or removed.  Rows are taken out
by writing the dates they stand on anew: the older folders stay in the list, with
these dates marked as replaced.  Rows of very many dates are listed in a small folder
instead, and readers leave them out.

Version files are created, never overwritten, so of two runs that started from the
same version only the first can publish.  The other one is refused, and the tables stay
as the first one left them.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger import schemas
from aidledger.session import new_run_id
from aidledger.sources.sinks import create_file, file_names, read_file, remove_folder, write_ledger, write_table
from aidledger.sources.tables import read_table

FOLDER = "_versions"
# So many folders of one level are merged into one of the next, so their number grows with the logarithm of the appends.
MERGED_AT_ONCE = 8
# The level of a table that was written as a whole; it is never merged.
WHOLE = 99
# Dates replaced at once beyond which the removed rows are listed instead.
MOST_VALUES = 200
# Lists of removed rows that a folder may have before its table is written anew as a whole.
MOST_LISTS = 8


class Conflict(RuntimeError):
    """Another run has published since this one read its tables."""


# Tables kept in one folder for each value of a column.
FOLDERS_BY = {"ledger_codes": "bucket"}


@dataclass(frozen=True)
class Part:
    """One folder of a table; rows whose column `by` has one of the `replaced` values, or whose seq stands in a `removed` folder, no longer count.

    A `typed` folder has the declared columns and types, so its files need not be looked into before they are read.
    """

    path: str
    fmt: str = "parquet"
    by: str | None = None
    replaced: tuple[str | None, ...] = ()
    level: int = 0
    removed: tuple[str, ...] = ()
    typed: bool = False

    def rows(self, spark: SparkSession, name: str) -> DataFrame:
        if self.typed:
            return spark.read.schema(schemas.TABLES[name]).parquet(self.path).select(schemas.TABLES[name].fieldNames())
        return read_table(spark, self.path, name, self.fmt)

    def kept(self, rows: DataFrame) -> DataFrame:
        return rows.where(~among(rows, self.by, self.replaced)) if self.replaced else rows


def without(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """Rows whose seq is not among the removed ones."""
    gone = removed.select(F.col("seq").alias("_gone"))
    return rows.join(gone, rows["seq"] == gone["_gone"], "left_anti")


def among(rows: DataFrame, column: str, values: tuple[str | None, ...]) -> Column:
    """Whether a column has one of some values, given as text; null is a value like others."""
    kind = rows.schema[column].dataType
    known = [F.lit(v).cast(kind) for v in values if v is not None]
    return F.coalesce(F.col(column).isin(known), F.lit(None in values)) if known else F.col(column).isNull()


@dataclass
class Snapshot:
    """The tables of one version, and the changes that a run makes to them."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, list[Part]] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)
    # Whether ledger rows are written in one folder per date.
    by_date_folders: bool = False

    def read(self, name: str) -> DataFrame:
        """All rows of a table."""
        return self._rows(name, self.tables[name])

    def _rows(self, name: str, parts: list[Part]) -> DataFrame:
        """Rows of some folders; those with the same lists of removed rows are compared with them together."""
        alike: dict[tuple[str, ...], list[DataFrame]] = {}
        for p in parts:
            alike.setdefault(p.removed, []).append(p.kept(p.rows(self.spark, name)))
        groups = [(reduce(DataFrame.unionByName, frames), removed) for removed, frames in alike.items()]
        return reduce(DataFrame.unionByName, [without(rows, self.spark.read.schema("seq long").parquet(*removed)) if removed else rows for rows, removed in groups])

    def _written(self, name: str, rows: DataFrame, level: int = 0) -> Part:
        path = f"{self.root}/{name}/{new_run_id()}"
        if name == "ledger":
            typed = rows.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.LEDGER]
            return Part(write_ledger(rows, path, by_date_folders=True) if self.by_date_folders else write_table(rows, path), level=level, typed=typed)
        return Part(write_table(rows, path, partition_by=FOLDERS_BY.get(name)), level=level)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write a table anew."""
        self.tables[name] = [self._written(name, rows, WHOLE)]

    def append(self, name: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Add rows to a table without reading it.

        Now and then the newest small folders become one, less what `merge` leaves out of their rows.
        """
        self._add(name, self._written(name, rows), merge)

    def append_unseen(self, name: str, rows: DataFrame) -> None:
        """Add the rows whose seq the table does not hold yet, each seq once.

        The rows are written as they come, and only their seq is then compared, with those
        stored in the same range.  Only if some must be left out are the others written once more.
        """
        written = self._written(name, rows)
        arrived = self.spark.read.schema(rows.schema).parquet(written.path)
        per_seq = arrived.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
        found = per_seq.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.max("n").alias("n")).first()
        if found["n"] is None:
            return
        unseen = arrived
        if name in self.tables:
            in_range = F.col("seq").between(found["lo"], found["hi"]) | F.col("seq").isNull()
            stored = self.read(name).where(in_range).select(F.col("seq").alias("_stored"))
            known = stored.join(arrived.select("seq"), F.col("_stored").eqNullSafe(F.col("seq")), "left_semi")
            if not known.isEmpty():
                unseen = arrived.join(known, F.col("seq").eqNullSafe(F.col("_stored")), "left_anti")
        if found["n"] > 1 or unseen is not arrived:
            first, written = written, self._written(name, unseen.dropDuplicates(["seq"]))
            remove_folder(self.spark, first.path)
            if self.spark.read.schema(rows.schema).parquet(written.path).isEmpty():
                return
        self._add(name, written)

    def _add(self, name: str, part: Part, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        parts = [*self.tables.get(name, []), part]
        while len(newest := parts[-MERGED_AT_ONCE:]) == MERGED_AT_ONCE and newest[0].level == newest[-1].level < WHOLE:
            parts = [*parts[:-MERGED_AT_ONCE], self._written(name, merge(self._rows(name, newest)), newest[0].level + 1)]
        self.tables[name] = parts

    def remove(self, name: str, removed: DataFrame, by: str) -> None:
        """Take out the rows listed by `seq`; only rows that share a value of column `by` with one of them are written anew.

        With very many such values no row is: the removed ones are listed beside the table.
        `removed` has both columns, as stored.
        """
        values = [r[0] for r in removed.select(F.col(by).cast("string")).distinct().limit(MOST_VALUES + 1).collect()]
        if not values:
            return
        parts = self.tables[name]
        if len(values) > MOST_VALUES or any(p.by not in (None, by) for p in parts):
            if any(len(p.removed) >= MOST_LISTS for p in parts):
                self.replace(name, without(self.read(name), removed))
                return
            listed = write_table(removed.select("seq"), f"{self.root}/{name}_removed/{new_run_id()}")
            self.tables[name] = [replace(p, removed=(*p.removed, listed)) for p in parts]
            return
        rows = self.read(name)
        left = without(rows.where(among(rows, by, tuple(values))), removed)
        self.tables[name] = [replace(p, by=by, replaced=tuple(sorted({*p.replaced, *values}, key=str))) for p in parts]
        # The rows to write still come from the folders as they were.
        self.append(name, left)

    def publish(self) -> int:
        """Make the changes the next version; raises Conflict if another run has published since."""
        content = {
            "builds_on": self.number,
            "published": datetime.datetime.now(datetime.UTC).isoformat(timespec="seconds"),
            "notes": self.notes,
            "tables": {name: [vars(p) for p in parts] for name, parts in self.tables.items()},
        }
        number = self.number + 1
        if not create_file(self.spark, f"{self.root}/{FOLDER}/{number:012d}.json", json.dumps(content, indent=1)):
            raise Conflict(f"version {number} of {self.root} was published by another run; start again from it")
        self.number = number
        return number


def snapshot(spark: SparkSession, root: str, number: int | None = None) -> Snapshot:
    """The tables of a version, by default the newest; version 0 has none."""
    root = root.rstrip("/")
    if number is None:
        number = max((int(n.removesuffix(".json")) for n in file_names(spark, f"{root}/{FOLDER}") if n.endswith(".json")), default=0)
    if number == 0:
        return Snapshot(spark, root, 0)
    content = json.loads(read_file(spark, f"{root}/{FOLDER}/{number:012d}.json"))
    parts = {name: [Part(**{**p, "replaced": tuple(p["replaced"]), "removed": tuple(p.get("removed", ()))}) for p in of] for name, of in content["tables"].items()}
    return Snapshot(spark, root, number, parts, content["notes"])
