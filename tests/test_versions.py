"""Numbered versions of the tables, stored totals, and files whose types differ."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aidledger.operators import reconciliation, statements
from aidledger.operators.totals import statement_totals
from aidledger.operators.wallets import allocate_funds, complete_award_forms
from aidledger.plans import upkeep
from aidledger.schemas import TABLES
from aidledger.sources import Conflict, Tables, read_ledger, snapshot
from aidledger.sources.catalog import CURRENT_CONF
from aidledger.sources.versions import MOST_LISTS
from tests.helpers import d, frame, m


def random_rows(seqs, seed):
    rng = random.Random(seed)
    parties = ["Papdale", "RGU", "OICNew", "C1", "C2", None]
    return [
        {
            "seq": s, "date": d(rng.choice([None, "2021-03-01", "2021-03-02", "2022-01-01", "2019-12-31"])), "sender": rng.choice(parties),
            "recipient": rng.choice(parties), "type": rng.choice(["Food", "Cash"]), "txn_type": "Spend", "value": rng.choice([None, m(rng.randint(-999, 9999) / 100)]),
        }
        for s in seqs
    ]


def scans(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")


def test_statements_read_their_rows_once_and_stay_right_after_appends(spark, tmp_path):
    tables = snapshot(spark, str(tmp_path))
    batches = [random_rows(range(1 + 200 * i, 201 + 200 * i), i) for i in range(3)]
    for batch in batches:
        rows = frame(spark, "ledger", batch)
        tables.append("ledger", rows)
        tables.append("statement_totals", statement_totals(rows))
    ledger, totals = tables.read("ledger"), tables.read("statement_totals")
    fields = ("date", "seq")
    dated = sorted((r for b in batches for r in b if r["date"] and r["value"] is not None and r["date"] >= d("2020-01-01")), key=lambda r: [r[f] for f in fields])
    for store in ("Papdale", "RGU"):
        sum_, expected = 0, []
        for r in dated:
            for role, sign in (("recipient", 1), ("sender", -1)):
                if r[role] == store:
                    sum_ += sign * int(r["value"])
                    expected.append((r["seq"], sum_))
        account = statements.store_account(ledger, totals=totals).where(F.col("store") == store)
        assert [(r.seq, r.cumulative_total) for r in account.orderBy("date", "seq", "direction").collect()] == expected
    pence, expected = 0, []
    for r in dated:
        if r["sender"] == "OICNew" and r["date"] <= d("2021-03-02"):
            pence += r["value"]
            expected.append(pence)
    statement = statements.sender_statement(ledger, "OICNew", end="2021-03-02", in_pounds=False, totals=totals)
    assert [r.cumulative_total for r in statement.orderBy("date", "seq").collect()] == expected
    # Three folders each of rows and of totals; without totals the rows are read twice.
    assert scans(statement) == 6 and scans(statements.sender_statement(ledger, "OICNew")) == 6
    one = spark.read.schema(TABLES["ledger"]).parquet(tables.tables["ledger"][0].path)
    assert scans(statements.store_account(one)) == 2
    # Nothing is stored for clients, so their statements add up the rows.
    assert statements.sender_statement(ledger, "C1", totals=totals).count() == statements.sender_statement(ledger, "C1").count() > 0


def test_rows_are_taken_out_by_date_and_other_folders_stay(spark, tmp_path):
    tables = snapshot(spark, str(tmp_path))
    rows = random_rows(range(1, 301), 5)
    tables.append("ledger", frame(spark, "ledger", rows[:200]))
    tables.append("ledger", frame(spark, "ledger", rows[200:]))
    before = [p.path for p in tables.tables["ledger"]]
    gone = [r for r in rows if r["date"] in (None, d("2021-03-01"))][::3]
    tables.remove("ledger", frame(spark, "ledger", gone).select("seq", "date"), "date")
    tables.remove("ledger", frame(spark, "ledger", [rows[0]]).select("seq", "date").where("seq < 0"), "date")
    left = {r["seq"] for r in rows} - {r["seq"] for r in gone}
    assert sorted(r.seq for r in tables.read("ledger").collect()) == sorted(left)
    *reused, new = tables.tables["ledger"]
    assert [p.path for p in reused] == before and {p.replaced for p in reused} == {("2021-03-01", None)}
    assert {r.date for r in spark.read.parquet(new.path).collect()} <= {None, d("2021-03-01")}
    # A second removal from a date that was written anew.
    again = next(r for r in rows if r["seq"] in left and r["date"] == d("2021-03-01"))
    tables.remove("ledger", frame(spark, "ledger", [again]).select("seq", "date"), "date")
    assert sorted(r.seq for r in tables.read("ledger").collect()) == sorted(left - {again["seq"]})
    assert tables.publish() == 1
    assert sorted(r.seq for r in snapshot(spark, str(tmp_path)).read("ledger").collect()) == sorted(left - {again["seq"]})


def test_rows_of_very_many_dates_are_listed_and_no_folder_is_written_anew(spark, tmp_path):
    rows = spark.range(1, 1001).selectExpr("id as seq", "date_add(date'2021-01-01', cast(id % 500 as int)) as date")
    tables = snapshot(spark, str(tmp_path))
    tables.append("ledger", rows.where("seq <= 600"))
    tables.append("ledger", rows.where("seq > 600"))
    before = [p.path for p in tables.tables["ledger"]]
    left = set(range(1, 1001)) - set(range(3, 1001, 3))
    tables.remove("ledger", rows.where("seq % 3 = 0"), "date")
    assert [p.path for p in tables.tables["ledger"]] == before
    # Rows added later stay, whatever their seq; a removal by date still works.
    tables.append("ledger", rows.where("seq = 3"))
    tables.remove("ledger", rows.where("seq = 1"), "date")
    tables.publish()
    now = snapshot(spark, str(tmp_path))
    assert sorted(r.seq for r in now.read("ledger").collect()) == sorted(left - {1} | {3})
    for _ in range(MOST_LISTS):
        now.remove("ledger", rows.where("seq % 3 = 1"), "date")
    assert len(now.tables["ledger"]) == 1 and not now.tables["ledger"][0].removed
    assert sorted(r.seq for r in now.read("ledger").collect()) == sorted({3, *range(2, 1001, 3)})


def test_the_second_of_two_runs_from_one_version_is_refused(spark, tmp_path):
    first, second = snapshot(spark, str(tmp_path)), snapshot(spark, str(tmp_path))
    first.append("ledger", frame(spark, "ledger", [{"seq": 1}]))
    second.append("ledger", frame(spark, "ledger", [{"seq": 2}]))
    assert first.publish() == 1
    with pytest.raises(Conflict):
        second.publish()
    now = snapshot(spark, str(tmp_path))
    assert [r.seq for r in now.read("ledger").collect()] == [1]
    now.append("ledger", frame(spark, "ledger", [{"seq": 2}]))
    assert now.publish() == 2 and snapshot(spark, str(tmp_path), 1).read("ledger").count() == 1


def test_runs_on_current_tables_find_what_earlier_ones_appended(spark, tmp_path):
    """The awards below are made up for the test."""
    award = {"txn_code": "T1", "sender": "HOUSE", "recipient": "C1", "type": "Food", "value": m(5), "date": d("2024-01-01"), "time": "10:00", "currency": "GBP"}
    undo = {k: award[k] for k in ("recipient", "type", "sender", "currency", "date", "time")}
    tables = {
        "ledger": [{"seq": 1, "recipient": "Papdale", "value": m(3), "date": d("2024-01-01"), "txn_code": "A"}],
        "wallets": [{"seq": 1, "urn": "HOUSE", "username": "h", "food": m(50)}, {"seq": 2, "urn": "C1", "username": "c", "food": m(0)}],
        "allocation_requests": [{"seq": 1, **award}],
        "reversal_requests": [{"seq": 1, **undo}, {"seq": 2, **undo}],
    }
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    base = str(tmp_path)
    assert [r.status for r in upkeep.allocate_funds(spark, base).collect()] == ["accepted"]
    assert upkeep.keep_statement_totals(spark, base).count() > 0
    spark.conf.set(CURRENT_CONF, "true")
    try:
        assert [r.status for r in upkeep.allocate_funds(spark, base).collect()] == ["duplicate_code"]
        assert [r.txn_code for r in Tables(spark, base).ledger().orderBy("seq").collect()] == ["A", "T1"]
        assert [r.status for r in upkeep.reverse_allocations(spark, base).orderBy("seq").collect()] == ["reversed", "no_match"]
        now = Tables(spark, base)
        assert [r.txn_code for r in now.ledger().collect()] == ["A"]
        assert {r.urn: int(r.food) for r in now.wallets().collect()} == {"HOUSE": 50, "C1": 0}
        sums = now.statement_totals().groupBy("role", "party").agg(F.sum("pence").alias("pence")).where("pence != 0")
        assert {(r.role, r.party, int(r.pence)) for r in sums.collect()} == {("recipient", "Papdale", 3)}
    finally:
        spark.conf.unset(CURRENT_CONF)


def test_files_of_different_types_load_together(spark, tmp_path):
    path = str(tmp_path / "ledger.parquet")
    kinds = {1: "'7.50' as value", 2: "8.25 as value", 3: "cast(9 as int) as Value", 4: "'ten' as value", 5: "'2024-01-01' as date", 6: "date'2024-01-02' as date"}
    for seq, kind in kinds.items():
        spark.range(1).selectExpr(f"{seq}L as seq", kind).write.mode("append").parquet(path)
    found = {r.seq: (r.value, r.date) for r in read_ledger(spark, path).collect()}
    assert found == {1: (m("7.5"), None), 2: (m("8.25"), None), 3: (m(9), None), 4: (None, None), 5: (None, d("2024-01-01")), 6: (None, d("2024-01-02"))}


def test_award_forms_are_completed_with_codes_of_their_own(spark, sf_small):
    t = Tables(spark, sf_small)
    forms = t.table("allocation_requests").withColumns({c: F.when(F.col("seq") % 5 != i, F.col(c)) for i, c in enumerate(("txn_code", "date", "time", "currency"))})
    done = complete_award_forms(forms, t.ledger(), F.lit("2025-12-31 09:30").cast("timestamp"))
    plain, completed = ({r.seq: r.status for r in allocate_funds(t.ledger(), t.wallets(), f).status.collect()} for f in (forms, done))
    rows, given = {r.seq: r for r in done.collect()}, forms.collect()
    new = [rows[r.seq].txn_code for r in given if r.txn_code is None]
    assert new and len(set(new)) == len(new) and all(c.isalnum() and len(c) == 16 for c in new)
    assert not set(new) & ({r.txn_code for r in t.ledger().select("txn_code").collect()} | {r.txn_code for r in given})
    for form in given:
        row = rows[form.seq]
        assert (row.date, row.time, row.currency) == (form.date or d("2025-12-31"), form.time or "09:30", form.currency or "GBP")
        assert completed[form.seq] == plain[form.seq] if form.txn_code else completed[form.seq] != "duplicate_code"


def test_feeds_beside_the_ledger(spark):
    base = {"date": d("2024-01-01"), "sender": "F", "recipient": "C", "type": "Food", "value": m(5)}
    ledger = frame(spark, "ledger", [{**base, "seq": 1, "txn_code": "a"}, {**base, "seq": 2, "txn_code": "a", "value": m(6), "date": None}, {**base, "seq": 3}, {**base, "seq": 4, "txn_code": "b", "txn_type": "Spend"}])
    feed = frame(spark, "ledger", [{**base, "seq": 10 + i, "txn_code": c} for i, c in enumerate(["a", "a", "a", None, "b", "A"])])
    found = {(r.txn_code, r.feed_seq, r.ledger_seq, r.status, tuple(r.differences)) for r in reconciliation.reconcile_feeds(ledger, feed).collect()}
    assert found == {
        ("a", 10, 1, "agrees", ()), ("a", 11, 2, "differs", ("date", "value")), ("a", 12, None, "only_feed", ()), (None, 13, None, "only_feed", ()),
        ("b", 14, None, "only_feed", ()), ("A", 15, None, "only_feed", ()), (None, None, 3, "only_ledger", ()),
    }
    history = {(r.source, r.seq) for r in reconciliation.full_history_ledger(ledger, feed).collect()}
    assert history == {("ledger", i) for i in (1, 2, 3, 4)} | {("feeds", 13), ("feeds", 15)}
