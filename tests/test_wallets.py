"""Batch wallet upkeep: statuses, balance moves and the invariants they keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aidledger.operators import wallets as ops
from tests.helpers import d, frame, m


@pytest.fixture()
def start(spark):
    wallets = frame(
        spark,
        "wallets",
        [
            dict(seq=1, urn="HOUSE", username="house", electricity=m(0), food=m(0), cash=m(0)),
            dict(seq=2, urn="C1", username="ann", electricity=m(0), food=m(0), cash=m(0)),
        ],
    )
    ledger = frame(spark, "ledger", [])
    return ledger, wallets


def _requests(spark, rows):
    return frame(
        spark,
        "allocation_requests",
        [
            dict(seq=s, txn_code=c, recipient=r, type="Food", value=m(v), sender="OICNew", date=d("2024-01-01"),
                 time="10:00", currency="GBP", delivery_method="App")
            for s, c, r, v in rows
        ],
    )


def _balances(wallets):
    return {r.urn: r.food for r in wallets.collect()}


def test_allocate_statuses_and_moves(spark, start):
    ledger, wallets = start
    reqs = _requests(spark, [(1, "x", "C9", 10), (2, "x", "C1", 20), (3, "x", "C1", 30), (4, "y", "C1", -5)])
    result = ops.allocate_funds(ledger, wallets, reqs)
    statuses = {r.seq: r.status for r in result.status.collect()}
    assert statuses == {1: "no_wallet", 2: "accepted", 3: "duplicate_code", 4: "invalid_value"}
    assert _balances(result.tables["wallets"]) == {"HOUSE": m(-20), "C1": m(20)}
    (new,) = result.appended["ledger"].collect()
    assert (new.seq, new.txn_code, new.txn_type, new.admin_cost) == (1, "x", "Create", m(0))


def test_allocate_then_reverse_restores_balances(spark, start):
    ledger, wallets = start
    reqs = _requests(spark, [(2, "x", "C1", 20)])
    first = ops.allocate_funds(ledger, wallets, reqs)
    ledger2 = ledger.unionByName(first.appended["ledger"])
    wallets2 = spark.createDataFrame(first.tables["wallets"].collect(), wallets.schema)
    undo = frame(
        spark,
        "reversal_requests",
        [
            dict(seq=1, recipient="C1", type="Food", sender="OICNew", currency="GBP", date=d("2024-01-01"), time="10:00"),
            dict(seq=2, recipient="C1", type="Food", sender="OICNew", currency="GBP", date=d("2024-01-01"), time="10:00"),
        ],
    )
    second = ops.reverse_allocations(ledger2, wallets2, undo)
    statuses = {r.seq: (r.status, r.value) for r in second.status.collect()}
    assert statuses == {1: ("reversed", m(20)), 2: ("no_match", None)}
    assert _balances(second.tables["wallets"]) == {"HOUSE": m(0), "C1": m(0)}
    assert second.tables["ledger"].count() == 0


def test_allocation_keeps_type_totals(spark, start):
    ledger, wallets = start
    reqs = _requests(spark, [(i, f"c{i}", "C1" if i % 2 else "HOUSE", i) for i in range(1, 9)])
    result = ops.allocate_funds(ledger, wallets, reqs)
    before = wallets.agg(F.sum("food")).first()[0]
    after = result.tables["wallets"].agg(F.sum("food")).first()[0]
    assert before == after
    assert result.status.count() == reqs.count()


def test_open_wallets_earlier_rejection_reserves_nothing(spark, start):
    _, wallets = start
    reqs = frame(
        spark,
        "wallet_requests",
        [
            dict(seq=1, action="open", urn="N1", username="bob", food=m(0)),
            dict(seq=2, action="open", urn="N2", username="bob", food=m(0)),
            dict(seq=3, action="open", urn="N2", username="cat", food=m(0)),
            dict(seq=4, action="open", urn="C1", username="dan", food=m(0)),
            dict(seq=5, action="open", urn="N3", username="ann", food=m(0)),
            dict(seq=6, action="open", urn=None, username="eve"),
            dict(seq=7, action="open", urn="N4", username=None, food=m(-1)),
            dict(seq=8, action="open", urn="N5", username=None, food=m(1)),
            dict(seq=9, action="open", urn="N6", username=None, food=m(1)),
        ],
    )
    result = ops.open_wallets(wallets, reqs)
    statuses = {r.seq: r.status for r in result.status.collect()}
    assert statuses == {
        1: "opened",
        2: "username_taken",
        3: "opened",
        4: "urn_exists",
        5: "username_taken",
        6: "invalid_urn",
        7: "invalid_value",
        8: "opened",
        9: "opened",
    }
    new = result.appended["wallets"].orderBy("seq").collect()
    assert [(r.seq, r.urn) for r in new] == [(3, "N1"), (4, "N2"), (5, "N5"), (6, "N6")]


def test_open_wallets_chain_of_clashes(spark, start):
    _, wallets = start
    # r1 opens; r2 clashes with r1 on urn; r3 then only clashes with the
    # rejected r2, so it opens; r4 clashes with r3 on username.
    reqs = frame(
        spark,
        "wallet_requests",
        [
            dict(seq=1, action="open", urn="A", username="u1"),
            dict(seq=2, action="open", urn="A", username="u2"),
            dict(seq=3, action="open", urn="B", username="u2"),
            dict(seq=4, action="open", urn="C", username="u2"),
        ],
    )
    statuses = {r.seq: r.status for r in ops.open_wallets(wallets, reqs).status.collect()}
    assert statuses == {1: "opened", 2: "urn_exists", 3: "opened", 4: "username_taken"}


def test_settle_subtracts_paid(spark, start):
    _, wallets = start
    pays = frame(
        spark,
        "settlement_requests",
        [
            dict(seq=1, urn="C1", type="Food", paid=m(5)),
            dict(seq=2, urn="C1", type="Food", paid=m("2.50")),
            dict(seq=3, urn="C1", type="food", paid=m(1)),
            dict(seq=4, urn="C9", type="Food", paid=m(1)),
            dict(seq=5, urn="C1", type="Food", paid=m(-1)),
        ],
    )
    result = ops.settle_wallets(wallets, pays)
    (row,) = result.status.collect()
    assert (row.urn, row.type, row.n, row.old_balance, row.paid_total, row.new_balance) == (
        "C1", "Food", 2, m(0), m("7.50"), m("-7.50")
    )
    assert _balances(result.tables["wallets"])["C1"] == m("-7.50")


def test_close_wallets_reports_counts(spark):
    wallets = frame(spark, "wallets", [dict(seq=1, urn="A"), dict(seq=2, urn="A"), dict(seq=3, urn="B")])
    reqs = frame(
        spark,
        "wallet_requests",
        [dict(seq=1, action="close", urn="A"), dict(seq=2, action="close", urn="A"), dict(seq=3, action="close", urn="Z"),
         dict(seq=4, action="close", urn=None)],
    )
    result = ops.close_wallets(wallets, reqs)
    assert {r.seq: (r.removed, r.status) for r in result.status.collect()} == {
        1: (2, "closed"), 2: (2, "closed"), 3: (0, "unknown_urn"), 4: (0, "unknown_urn")
    }
    assert [r.urn for r in result.tables["wallets"].collect()] == ["B"]


def test_donations_record_and_reverse(spark):
    wallets = frame(spark, "wallets", [dict(seq=1, urn="F1", balance=m(100)), dict(seq=2, urn="F2")])
    donations = frame(spark, "donations", [dict(seq=1, date=d("2024-01-01"), time="09:00", funded_by="F1", value=m(10), currency="GBP")])
    reqs = frame(
        spark,
        "donation_requests",
        [
            dict(seq=1, action="record", date=d("2024-02-01"), time="10:00", funded_by="F1", value=m(5), currency="GBP"),
            dict(seq=2, action="record", date=d("2024-02-01"), time="10:00", funded_by="F1", value=m(5), currency="GBP"),
            dict(seq=3, action="record", date=d("2024-02-01"), time="10:00", funded_by="F2", value=m(5), currency="GBP"),
            dict(seq=4, action="record", date=d("2024-02-01"), time="10:00", funded_by="F1", value=None, currency="GBP"),
            dict(seq=5, action="reverse", date=d("2024-01-01"), time="09:00", funded_by="F1", value=m(10), currency="GBP"),
            dict(seq=6, action="reverse", date=d("2024-01-01"), time="09:00", funded_by="F1", value=m(10), currency="GBP"),
        ],
    )
    rec = ops.record_donations(donations, wallets, reqs)
    assert {r.seq: r.status for r in rec.status.collect()} == {1: "recorded", 2: "recorded", 3: "no_wallet", 4: "invalid_value"}
    assert {r.urn: r.balance for r in rec.tables["wallets"].collect()} == {"F1": m(110), "F2": None}
    assert sorted(r.seq for r in rec.appended["donations"].collect()) == [2, 3]
    rev = ops.reverse_donations(donations, wallets, reqs)
    assert {r.seq: (r.status, r.removed_seq) for r in rev.status.collect()} == {5: ("reversed", 1), 6: ("no_match", None)}
    assert {r.urn: r.balance for r in rev.tables["wallets"].collect()} == {"F1": m(90), "F2": None}


def test_vouchers_add_and_remove(spark):
    feed = frame(spark, "voucher_feed", [dict(seq=1, voucher_code="V1"), dict(seq=2, voucher_code="V1"), dict(seq=3, voucher_code="V2")])
    reqs = frame(
        spark,
        "voucher_requests",
        [
            dict(seq=1, action="remove", voucher_code="V1"),
            dict(seq=2, action="add", voucher_code="V9", urn="C1"),
            dict(seq=3, action="remove", voucher_code="V1"),
            dict(seq=4, action="remove", voucher_code="V1"),
            dict(seq=5, action="remove", voucher_code=None),
        ],
    )
    removed = ops.remove_vouchers(feed, reqs)
    assert {r.seq: (r.status, r.removed_seq) for r in removed.status.collect()} == {
        1: ("removed", 1), 3: ("removed", 2), 4: ("no_match", None), 5: ("no_match", None)
    }
    assert [r.seq for r in removed.tables["voucher_feed"].collect()] == [3]
    (added,) = ops.add_vouchers(feed, reqs).appended["voucher_feed"].collect()
    assert (added.seq, added.type, added.value, added.store) == (4, "Electricity", "0", "papale")


def _open_wallets_one_by_one(wallet_rows, request_rows):
    """The forms' behaviour: requests checked one at a time in seq order."""
    urns = {w.urn for w in wallet_rows if w.urn is not None}
    names = {w.username for w in wallet_rows if w.username is not None}
    out = {}
    for r in sorted(request_rows, key=lambda r: r.seq):
        if r.action != "open" or (r.username is None and r.balance is not None):
            continue
        if r.urn is None:
            out[r.seq] = "invalid_urn"
        elif any(v is not None and v < 0 for v in (r.electricity, r.food, r.cash, r.misc)):
            out[r.seq] = "invalid_value"
        elif r.urn in urns:
            out[r.seq] = "urn_exists"
        elif r.username is not None and r.username in names:
            out[r.seq] = "username_taken"
        else:
            out[r.seq] = "opened"
            urns.add(r.urn)
            if r.username is not None:
                names.add(r.username)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_open_wallets_matches_one_by_one_checks(spark, data_root, folder):
    from aidledger.sources import Tables

    t = Tables(spark, str(data_root / folder))
    wallets, requests = t.wallets(), t.table("wallet_requests")
    expected = _open_wallets_one_by_one(wallets.collect(), requests.collect())
    got = {r.seq: r.status for r in ops.open_wallets(wallets, requests).status.collect()}
    assert got == expected
