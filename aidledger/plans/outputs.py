"""Where a job run writes, and how it hands back what it wrote."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from aidledger.session import run_dir
from aidledger.sources import export_csv, write_table

log = logging.getLogger("aidledger")


class Run:
    """One run of a job: a fresh folder of its own under the output root."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.job = job
        self.dir = run_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` once as Parquet and return a frame reading it back.

        Later steps (a CSV export, the returned result) read the written
        table instead of recomputing the plan, and its lineage is cut.
        """
        path = write_table(df, self.path(name))
        return self.spark.read.parquet(path)

    def tables(self, frames: Mapping[str, DataFrame], threads: int = 4) -> dict[str, DataFrame]:
        """Write several independent tables at once and read each back.

        The writes are separate Spark jobs submitted from a few threads, so
        small tables do not leave the cluster idle while they run one by one.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(frames)))) as pool:
            futures = {name: pool.submit(self.table, df, name) for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def csvs(self, frames: Mapping[str, tuple[DataFrame, Sequence[str]]], threads: int = 4) -> dict[str, str]:
        """Export several tables as CSV at once; values are (frame, order)."""
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(frames)))) as pool:
            futures = {name: pool.submit(self.csv, df, name, order) for name, (df, order) in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def csv(self, df: DataFrame, name: str, order_by=()) -> str:
        return export_csv(df, self.path(f"{name}.csv"), order_by)

    def report(self, counts: dict[str, int]) -> dict[str, int]:
        """Log row counts and keep them beside the outputs."""
        for name, n in counts.items():
            log.info("%s: %s = %d", self.job, name, n)
        rows = [(k, int(v)) for k, v in counts.items()]
        self.spark.createDataFrame(rows, "name string, rows bigint").coalesce(1).write.json(self.path("_counts"))
        return counts
