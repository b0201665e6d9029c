"""Readers for JSON lines and CSV exports with the application's field names."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from aidledger.sources import (
    export_csv,
    read_ledger,
    read_provider_feed,
    read_wallets,
)
from tests.helpers import d, m


def test_ledger_from_json_lines_with_raw_names(spark):
    folder = Path(tempfile.mkdtemp(prefix="json-ledger-"))
    rows = [
        {"seq": 1, "Transaction Code": "A1", "Date": "2022-01-05", "Sender": "OICNew", "Recipient": "C1",
         "Type": "Food", "Value": "30.75", "Admin Cost": None, "_id": "x1"},
        {"seq": 2, "Transaction Code": "A2", "Date": "not a date", "Value": "thirty", "Admin Cost": "1.20"},
    ]
    (folder / "part.json").write_text("\n".join(json.dumps(r) for r in rows))
    ledger = {r.seq: r for r in read_ledger(spark, str(folder), "json", fill_admin_cost=True).collect()}
    assert (ledger[1].txn_code, ledger[1].date, ledger[1].value, ledger[1].admin_cost) == ("A1", d("2022-01-05"), m("30.75"), m(0))
    assert (ledger[2].date, ledger[2].value, ledger[2].admin_cost) == (None, None, m("1.20"))
    assert ledger[1].currency is None


def test_wallets_merge_legacy_field(spark):
    folder = Path(tempfile.mkdtemp(prefix="json-wallets-"))
    rows = [
        {"seq": 1, "URN": "C1", "Username": "ann", "Electricity": 5, "Food": 1, "Cash": 2},
        {"seq": 2, "URN": "C2", "Electrity": 7, "Food": 0, "Misc": 3},
        {"seq": 3, "URN": "F1", "Balance": 100},
    ]
    (folder / "part.json").write_text("\n".join(json.dumps(r) for r in rows))
    wallets = {r.urn: r for r in read_wallets(spark, str(folder), "json").collect()}
    assert (wallets["C1"].shape, wallets["C2"].shape, wallets["F1"].shape) == ("client", "legacy", "funder")
    assert wallets["C2"].electricity == m(7)
    assert wallets["F1"].balance == m(100)


def test_provider_feed_from_csv_ignores_extra_fields(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-provider-"))
    (folder / "statement.csv").write_text(
        "seq,Payment Id,Payment Date,Product Name,Cost,Credit,Admin Fee,VAT,URN,Deliver To Postcode,Extra\n"
        '1,P1,04/02/2021 10:15,"Tesco Voucher [\'Email\']",25,,1.00,0.20,C2,KW15 1AA,zzz\n'
    )
    (row,) = read_provider_feed(spark, str(folder), "csv").collect()
    assert (row.payment_id, row.product_name, row.cost, row.postcode) == ("P1", "Tesco Voucher ['Email']", "25", "KW15 1AA")
    assert "Extra" not in row.asDict()


def test_csv_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-out-")
    df = spark.createDataFrame([(2, ["a", None]), (1, ["b"])], "seq long, dates array<string>")
    path = export_csv(df, f"{folder}/out.csv", ["seq"])
    back = spark.read.option("header", True).csv(path).collect()
    assert [(r.seq, r.dates) for r in back] == [("1", "[b]"), ("2", "[a, null]")]


def test_date_partitioned_ledger_prunes_and_round_trips(spark, sf_small):
    from aidledger.operators.statements import transactions_between
    from aidledger.sources import write_ledger
    from tests.helpers import multiset

    original = read_ledger(spark, f"{sf_small}/ledger.parquet")
    path = write_ledger(original, f"{tempfile.mkdtemp(prefix='ledger-by-date-')}/ledger", by_date_folders=True)
    stored = read_ledger(spark, path)
    assert stored.columns == original.columns
    assert multiset(stored.collect()) == multiset(original.collect())
    ranged = transactions_between(stored, "2022-01-01", "2022-03-31")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert ranged.count() == transactions_between(original, "2022-01-01", "2022-03-31").count()


def test_jobs_run_over_json_exports(spark, sf_small):
    from aidledger.plans import reports
    from aidledger.sources.catalog import INPUT_FORMAT_CONF
    from tests.helpers import multiset

    folder = tempfile.mkdtemp(prefix="json-tables-")
    for table in ("ledger", "voucher_feed", "provider_feed", "referral_feed"):
        spark.read.parquet(f"{sf_small}/{table}.parquet").write.json(f"{folder}/{table}.json")
    expected = multiset(reports.net_balance(spark, sf_small).collect())
    spark.conf.set(INPUT_FORMAT_CONF, "json")
    try:
        got = multiset(reports.net_balance(spark, folder).collect())
    finally:
        spark.conf.unset(INPUT_FORMAT_CONF)
    assert got == expected


def test_session_folders_follow_the_settings(spark):
    from aidledger.session import checkpoint_dir, output_root, run_dir

    assert "/checkpoints/" in checkpoint_dir(spark)
    assert output_root(spark) == spark.conf.get("spark.aidledger.outputDir").rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(output_root(spark))


def test_export_per_key_writes_one_folder_per_value(spark):
    from aidledger.sources import export_csv_per_key

    folder = tempfile.mkdtemp(prefix="per-key-")
    df = spark.createDataFrame([("C1", 2, "b"), ("C1", 1, "a"), ("C2", 1, "c")], "recipient string, seq long, x string")
    path = export_csv_per_key(df, f"{folder}/out", "recipient", ["seq"])
    names = sorted(p.name for p in Path(path).iterdir() if p.name.startswith("recipient="))
    assert names == ["recipient=C1", "recipient=C2"]
    # Part files are numbered in sort order; read them in that order.
    parts = sorted(p for p in Path(f"{path}/recipient=C1").iterdir() if p.name.startswith("part-"))
    c1 = [line.split(",")[-1] for part in parts for line in part.read_text().splitlines()[1:]]
    assert c1 == ["a", "b"]
