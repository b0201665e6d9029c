"""A whole upkeep run and its bank statement against requests applied one by one in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from aidledger.operators.wallets import open_wallets, opening_rounds
from aidledger.plans import upkeep
from aidledger.sources import Tables
from tests.helpers import frame, m

TYPES = {"Electricity": "electricity", "Food": "food", "Cash": "cash"}
FIELDS = ("electricity", "food", "cash", "misc", "balance")


def one_by_one(t: Tables) -> tuple[Counter, list[tuple]]:
    """Wallets and statement after all requests, each applied in turn."""

    def rows(name):
        return [r.asDict() for r in t.table(name).orderBy("seq").collect()]

    wallets, requests = rows("wallets"), rows("wallet_requests")
    closed = {r["urn"] for r in requests if r["action"] == "close"} - {None}
    wallets = [w for w in wallets if w["urn"] not in closed]
    for funders in (False, True):
        for r in requests:
            if r["action"] != "open" or funders != (r["username"] is None and r["balance"] is not None):
                continue
            bad = r["urn"] is None or any(r[c] is not None and r[c] < 0 for c in (("balance",) if funders else FIELDS[:4]))
            name = None if funders else r["username"]
            if not bad and all(w["urn"] != r["urn"] and (name is None or w["username"] != name) for w in wallets):
                wallets.append(r)

    statement = []
    first = {}
    for w in wallets:
        first.setdefault(w["urn"], w)

    def move(step, seq, urn, label, amount):
        field = "balance" if label == "Balance" else TYPES.get(label)
        wallet = first.get(urn)
        if urn is not None and field and wallet and wallet[field] is not None and amount is not None:
            wallet[field] += amount
            statement.append((step, seq, urn, label, amount, wallet[field]))

    def undo(old, asked, keys):
        """The earliest row equal to the request, taken out of `old`."""
        at = next((i for i, row in enumerate(old) if all(row[k] == asked[k] for k in keys)), None)
        return None if at is None else old.pop(at)

    donations, ledger = rows("donations"), rows("ledger")
    for r in rows("donation_requests"):
        funder = first.get(r["funded_by"]) if r["funded_by"] is not None else None
        if r["action"] == "record" and r["value"] is not None and r["value"] >= 0 and funder and funder["balance"] is not None:
            donations.append(r)
            move(4, r["seq"], r["funded_by"], "Balance", r["value"])
    codes = {r["txn_code"] for r in ledger} | {None}
    for r in rows("allocation_requests"):
        sides = [first.get(urn) for urn in (r["recipient"], "HOUSE")]
        field = TYPES.get(r["type"])
        if r["value"] is None or r["value"] < 0 or not field or r["recipient"] is None or r["txn_code"] in codes:
            continue
        if all(w and w[field] is not None for w in sides):
            codes.add(r["txn_code"])
            ledger.append(r)
            if r["recipient"] != "HOUSE":
                move(5, r["seq"], r["recipient"], r["type"], r["value"])
                move(5, r["seq"], "HOUSE", r["type"], -r["value"])
    for r in rows("reversal_requests"):
        gone = undo(ledger, r, ("recipient", "type", "sender", "currency", "date", "time"))
        if gone and gone["value"] is not None and gone["recipient"] != "HOUSE":
            move(6, r["seq"], gone["recipient"], gone["type"], -gone["value"])
            move(6, r["seq"], "HOUSE", gone["type"], gone["value"])
    for r in rows("settlement_requests"):
        if r["type"] in TYPES and r["paid"] is not None and r["paid"] >= 0:
            move(7, r["seq"], r["urn"], r["type"], -r["paid"])
    for r in rows("donation_requests"):
        gone = r["action"] == "reverse" and undo(donations, r, ("date", "time", "funded_by", "value", "currency"))
        if gone:
            move(8, r["seq"], gone["funded_by"], "Balance", None if gone["value"] is None else -gone["value"])
    return Counter((w["urn"], w["username"], *(w[f] for f in FIELDS)) for w in wallets), statement


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_run_equals_requests_applied_one_by_one(spark, data_root, folder):
    tables = Tables(spark, str(data_root / folder))
    wallets, statement = one_by_one(tables)
    after = upkeep.apply_all(spark, tables, movements=True)
    assert Counter(tuple(r) for r in after["wallets"].select("urn", "username", *FIELDS).collect()) == wallets
    found = after["movements"]
    assert found.columns == ["step", "seq", "urn", "balance_type", "amount", "balance_after"]
    assert statement and Counter(tuple(r) for r in found.collect()) == Counter(statement)


def test_each_round_of_openings_carries_only_the_undecided(spark):
    # Made-up requests: each shares its username with the one before or its URN with the one after.
    pairs = [(f"U{i // 2}", f"n{(i + 1) // 2}") for i in range(9)]
    asked = spark.createDataFrame([(i, *p, None) for i, p in enumerate(pairs)], "seq long, urn string, username string, _open boolean")
    rounds = [r.count() for r in opening_rounds(asked)]
    assert rounds == [9, 9, 7, 5, 3, 1]
    requests = frame(spark, "wallet_requests", [{"seq": i, "action": "open", "urn": u, "username": n, "food": m(1)} for i, (u, n) in enumerate(pairs)])
    status = open_wallets(frame(spark, "wallets", []), requests).status
    assert [r.status == "opened" for r in status.orderBy("seq").collect()] == [i % 2 == 0 for i in range(9)]
