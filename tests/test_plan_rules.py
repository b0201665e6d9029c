"""Plan rules: no Python code runs per row, and the flagship reads only what
it needs from the Parquet scan."""

from __future__ import annotations

import re
from pathlib import Path

import aidledger
from aidledger.operators import statements
from aidledger.sources import Tables

PACKAGE = Path(aidledger.__file__).parent


LEDGER_PARTS = ("functions", "operators", "plans", "sources", "streaming")


def test_no_python_udfs_in_the_ledger_jobs():
    pattern = re.compile(r"\b(udf|pandas_udf|mapInPandas|applyInPandas|mapInArrow|\.rdd\b)")
    offenders = [
        f"{p.relative_to(PACKAGE)}:{n}"
        for part in LEDGER_PARTS
        for p in (PACKAGE / part).rglob("*.py")
        for n, line in enumerate(p.read_text().splitlines(), 1)
        if pattern.search(line)
    ]
    assert offenders == []


def test_store_account_scan_prunes_and_pushes_filters(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    ledger = Tables(spark, sf_small).ledger()
    rows = statements.account_entries(ledger)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2020-01-01), LessThanOrEqual(date,2025-12-31), IsNotNull(value)" in scan
    assert "Or(In(recipient, [Papdale,RGU]),In(sender, [Papdale,RGU]))" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "admin_cost" not in read_schema and "postcode" not in read_schema
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
