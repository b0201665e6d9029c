"""Where jobs find their tables: the input folder, or what earlier runs published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidledger.session import output_root
from aidledger.sources.tables import read_table
from aidledger.sources.versions import WHOLE, Part, Snapshot, snapshot

INPUT_FORMAT_CONF = "spark.aidledger.inputFormat"
CURRENT_CONF = "spark.aidledger.current"


def tables_root(spark: SparkSession) -> str:
    """Folder of the published versions."""
    return f"{output_root(spark)}/tables"


class Tables:
    """Lazy access to the tables stored as `<base>/<name>.<fmt>`.

    The format defaults to the session setting `spark.aidledger.inputFormat`
    (parquet when unset), so every job can run over JSON-lines or CSV
    exports as well.  With `published`, tables that a version holds come from
    there.  It defaults to the newest version where the session setting
    `spark.aidledger.current` is true, so any job can work on the tables that
    the run before it left.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str | None = None, published: Snapshot | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.fmt = fmt or spark.conf.get(INPUT_FORMAT_CONF, "parquet")
        if published is None and spark.conf.get(CURRENT_CONF, "false") == "true":
            published = snapshot(spark, tables_root(spark))
        self.published = published

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if self.published and name in self.published.tables:
            return self.published.read(name)
        return read_table(self.spark, self.path(name), name, self.fmt)

    def to_change(self, *names: str) -> Snapshot:
        """A snapshot that holds the named tables, for a run to change and publish.

        A run from the input folder starts a new history on top of whatever was
        published; one from a published version can only follow that version.
        """
        held = self.published or Snapshot(self.spark, tables_root(self.spark), snapshot(self.spark, tables_root(self.spark)).number)
        tables = {name: held.tables.get(name, [Part(self.path(name), self.fmt, level=WHOLE)]) for name in {*held.tables, *names}}
        return Snapshot(self.spark, held.root, held.number, tables, dict(held.notes))

    def ledger(self) -> DataFrame:
        return self.table("ledger")

    def wallets(self) -> DataFrame:
        return self.table("wallets")

    def donations(self) -> DataFrame:
        return self.table("donations")

    def voucher_feed(self) -> DataFrame:
        return self.table("voucher_feed")

    def provider_feed(self) -> DataFrame:
        return self.table("provider_feed")

    def referral_feed(self) -> DataFrame:
        return self.table("referral_feed")

    def statement_totals(self) -> DataFrame | None:
        """Stored totals of the published ledger, if they are kept."""
        return self.table("statement_totals") if self.published and "statement_totals" in self.published.tables else None
