"""Every job with SQL beside it (stating what the job returns) must give the
same rows as DuckDB running that SQL over the same tables, compared as
multisets, with the same column names in the same order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

import aidledger.plans as plans_pkg
from aidledger.plans import reports, upkeep
from tests.helpers import multiset

SQL_DIR = Path(plans_pkg.__file__).parent / "sql"
JOBS = {p.stem: getattr(reports, p.stem, None) or getattr(upkeep, p.stem, None) for p in SQL_DIR.glob("*.sql")}
BATCH_JOBS = sorted(name for name, job in JOBS.items() if job is not None)


def _duck(folder: str):
    con = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = data_root / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} tables")
    return str(folder), _duck(str(folder))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_its_sql(spark, tables, name):
    folder, con = tables
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    expected_cols, expected = rel.columns, multiset(rel.fetchall())
    df = JOBS[name](spark, folder)
    assert df.columns == expected_cols
    assert multiset(df.collect()) == expected
