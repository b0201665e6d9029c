"""Files of different shapes, openings that clash, and upkeep on published tables."""

from __future__ import annotations

import json

from aidledger.operators import audits, feeds, statements
from aidledger.operators.wallets import open_wallets
from aidledger.plans import upkeep
from aidledger.schemas import TABLES
from aidledger.sources import Tables, read_table, read_wallets


def rows_of(spark, table, *rows):
    """Rows of a table from dicts; fields left out are null."""
    names = TABLES[table].fieldNames()
    text = spark.createDataFrame([tuple(None if r.get(n) is None else str(r[n]) for n in names) for r in rows], ", ".join(f"`{n}` string" for n in names))
    return text.select(*[text[f.name].cast(f.dataType) for f in TABLES[table].fields])


def test_fields_found_in_only_some_files_are_read(spark, tmp_path):
    folder = str(tmp_path / "wallets.parquet")
    spark.createDataFrame([(1, "A", "5.00")], "seq long, URN string, Electricity string").write.parquet(folder)
    spark.createDataFrame([(2, "B", "7.00")], "seq long, URN string, Electrity string").write.mode("append").parquet(folder)
    assert {(r.urn, str(r.electricity)) for r in read_wallets(spark, folder).collect()} == {("A", "5.00"), ("B", "7.00")}
    for number, row in enumerate([{"seq": 1, "Value": "x"}, {"seq": 2, "Value": "3.5", "Admin Cost": 1.2}]):
        (tmp_path / "ledger.json").mkdir(exist_ok=True)
        (tmp_path / "ledger.json" / f"{number}.json").write_text(json.dumps(row))
    found = {r.seq: (r.value, r.admin_cost) for r in read_table(spark, str(tmp_path / "ledger.json"), "ledger", "json").collect()}
    assert found[1] == (None, None) and [str(x) for x in found[2]] == ["3.50", "1.20"]


def test_every_clients_statement_has_all_dates(spark):
    ledger = rows_of(spark, "ledger", {"seq": 1, "date": "2026-03-01", "recipient": "C1", "value": "4.90"}, {"seq": 2, "recipient": "C1", "value": "2"})
    assert sorted((r.seq, r.amount) for r in statements.client_statements(ledger).collect()) == [(1, 4), (2, 2)]


def opened(spark, wallets, *pairs):
    requests = rows_of(spark, "wallet_requests", *[{"seq": i, "action": "open", "urn": u, "username": n} for i, (u, n) in enumerate(pairs, 1)])
    return [r.status for r in open_wallets(wallets, requests).status.orderBy("seq").collect()]


def test_a_urn_opened_earlier_is_named_before_a_taken_username(spark):
    ann = rows_of(spark, "wallets", {"seq": 1, "urn": "N0", "username": "ann"})
    assert opened(spark, ann, ("N1", "bob"), ("N1", "ann")) == ["opened", "urn_exists"]
    assert opened(spark, ann, ("A", "u1"), ("A", "u2"), ("B", "u2"), ("B", "u1")) == ["opened", "urn_exists", "opened", "urn_exists"]


def test_one_partys_statement_in_pounds_and_pence(spark):
    row = {"date": "2021-01-01", "recipient": "Papdale", "sender": "S"}
    ledger = rows_of(spark, "ledger", {**row, "seq": 1, "value": "20.75"}, {**row, "seq": 2, "value": "-5.50"}, {**row, "seq": 3, "value": "1", "recipient": "papdale"})
    pounds = statements.recipient_statement(ledger, "Papdale").orderBy("seq").collect()
    pence = statements.sender_statement(ledger, "S", in_pounds=False).orderBy("seq").collect()
    assert [r.cumulative_total for r in pounds] == [20, 15]
    assert [str(r.cumulative_total) for r in pence] == ["20.75", "15.25", "16.25"]


def test_ranked_dates_balances_and_rejects(spark):
    ledger = rows_of(
        spark, "ledger",
        {"seq": 1, "txn_code": "a", "recipient": "R", "sender": "F", "date": "2021-01-02", "value": "3"},
        {"seq": 2, "txn_code": "a", "recipient": "R", "sender": "F"},
        {"seq": 3, "txn_code": "b", "recipient": "Q", "sender": "G", "value": "1"},
    )
    found = {(r.list, r.item, r.rank, r.n, r.position, r.seq) for r in audits.ranked_dates(ledger).collect()}
    assert found == {
        ("repeat_clients", "R", 1, 2, 1, 1), ("repeat_clients", "R", 1, 2, 2, 2),
        ("duplicate_codes", "a", 1, 2, 1, 1), ("duplicate_codes", "a", 1, 2, 2, 2),
        ("senders", "F", 1, 2, 1, 1), ("senders", "F", 1, 2, 2, 2), ("senders", "G", 2, 1, 1, 3),
    }
    wallets = rows_of(spark, "wallets", {"seq": 1, "urn": "F", "balance": "10"}, {"seq": 2, "urn": "F", "balance": "99"}, {"seq": 3, "urn": "C", "cash": "1"})
    donations = rows_of(spark, "donations", {"seq": 1, "funded_by": "F", "value": "12"}, {"seq": 2, "funded_by": "F"})
    (row,) = audits.donation_balance_check(wallets, donations, ledger).collect()
    assert (row.urn, row.n_donations, int(row.donated), row.n_sent, int(row.sent), int(row.expected_balance), int(row.difference)) == ("F", 2, 12, 2, 3, 9, 1)
    vouchers = rows_of(spark, "voucher_feed", {"seq": 1, "date_allocated": "31/02/2023", "value": "£30"}, {"seq": 2, "date_allocated": "1/2/2023", "value": " 25"})
    referrals = rows_of(spark, "referral_feed", {"seq": 1, "date_submitted": "01/02/2023"})
    provider = rows_of(
        spark, "provider_feed",
        {"seq": 1, "product_name": "Shop Credit", "payment_date": "01/02/2023 10:00", "credit": "x"},
        {"seq": 2, "product_name": "Starting Balance"},
        {"seq": 3, "payment_date": "01/02/2023", "cost": "1", "admin_fee": "1.00"},
    )
    faults = {tuple(r) for r in feeds.feed_rejects(vouchers, provider, referrals).collect()}
    assert faults == {
        ("voucher_feed", 1, "date_allocated", "31/02/2023"), ("voucher_feed", 1, "value", "£30"),
        ("referral_feed", 1, "award_value", None), ("provider_feed", 1, "credit", "x"), ("provider_feed", 3, "vat", None),
    }


def test_sending_the_same_awards_again_accepts_none(spark, tmp_path):
    row = {"txn_code": "T1", "sender": "HOUSE", "recipient": "C1", "type": "Food", "value": "5", "date": "2024-01-01"}
    tables = {
        "wallets": rows_of(spark, "wallets", {"seq": 1, "urn": "HOUSE", "username": "h", "food": "50"}, {"seq": 2, "urn": "C1", "username": "c", "food": "0"}),
        "allocation_requests": rows_of(spark, "allocation_requests", {"seq": 1, **row}, {"seq": 2, **row}),
    }
    for name in ("ledger", "donations", "wallet_requests", "donation_requests", "reversal_requests", "settlement_requests", *tables):
        tables.get(name, rows_of(spark, name, {}).limit(0)).write.parquet(str(tmp_path / f"{name}.parquet"))
    first = upkeep.apply_all(spark, Tables(spark, str(tmp_path)))
    again = upkeep.apply_all(spark, upkeep.current_tables(spark, str(tmp_path)))
    for after in (first, again):
        assert {(r.urn, int(r.food)) for r in after["wallets"].collect()} == {("HOUSE", 45), ("C1", 5)}
        assert [r.txn_code for r in after["ledger"].collect()] == ["T1"]
