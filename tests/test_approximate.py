"""Approximate chart tables checked against exact figures on the stored tables."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from aidledger.plans import reports
from aidledger.sources import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_quantiles_within_rank_error(spark, data_root, folder):
    base = str(data_root / folder)
    ledger = Tables(spark, base).ledger()
    rows = (
        ledger.where(F.col("recipient").isin("Papdale", "Charis", "Unknown") & F.col("date").isNotNull() & F.col("value").isNotNull())
        .select(F.year("date").alias("y"), F.month("date").alias("m"), F.col("value").cast("double").alias("v"))
        .collect()
    )
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r.y, r.m)].append(r.v)
    got = {(r.year, r.month): r for r in reports.approx_monthly_quantiles(spark, base).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        n = len(values)
        assert got[key].n == n
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3"), (0.9, "p90"), (0.99, "p99")]:
            v = got[key][name]
            assert v in values
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            assert below <= p * n + 0.01 * n and upto >= p * n - 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_recipients_within_five_percent(spark, data_root, folder):
    base = str(data_root / folder)
    ledger = Tables(spark, base).ledger()
    rows = ledger.where((F.col("txn_type") == "Create") & F.col("date").isNotNull()).select(
        F.year("date").alias("y"), F.month("date").alias("m"), "recipient"
    ).collect()
    n_rows = collections.Counter((r.y, r.m) for r in rows)
    exact = collections.defaultdict(set)
    for r in rows:
        if r.recipient is not None:
            exact[(r.y, r.m)].add(r.recipient)
    got = {(r.year, r.month): r for r in reports.approx_distinct_recipients(spark, base).collect()}
    assert set(got) == set(n_rows)
    for key, n in n_rows.items():
        assert got[key].n_rows == n
        assert abs(got[key].distinct_recipients - len(exact[key])) <= 0.05 * len(exact[key])
