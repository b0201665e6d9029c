"""Small hand-computed cases for statements, audits and chart views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aidledger.operators import analytics, audits, statements
from aidledger.operators.lookups import donation_history
from tests.helpers import d, frame, m

# A nine-row ledger: a repeated code (d), a null date (seq 6), a null code
# and value (seq 7), a date past the report range (seq 8) and a null
# recipient (seq 9).
ROWS = [
    (1, "a", "2022-01-05", "OICNew", "C1", "Food", "30.75"),
    (2, "b", "2022-01-06", "C1", "Papdale", "Food", "20.75"),
    (3, "c", "2022-01-06", "Papdale", "C1", "Food", "5.50"),
    (4, "d", "2022-02-01", "C2", "Papdale", "Electricity", "40.50"),
    (5, "d", "2022-02-02", "C2", "Papdale", "Electricity", "40.50"),
    (6, "e", None, "Foodbank", "C2", "Cash", "10.00"),
    (7, None, "2022-03-01", "Foodbank", "C2", "Food", None),
    (8, "f", "2026-01-01", "C1", "Papdale", "Food", "7.00"),
    (9, "g", "2022-03-02", "OICNew", None, "Food", "3.00"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return frame(
        spark,
        "ledger",
        [
            dict(seq=s, txn_code=c, date=d(dt), sender=snd, recipient=r, type=t, value=m(v), admin_cost=m(0))
            for s, c, dt, snd, r, t, v in ROWS
        ],
    )


def test_store_account_signs_and_running_total(ledger):
    rows = statements.store_account(ledger, ["Papdale"]).orderBy("date", "seq", "direction").collect()
    assert [(r.seq, r.direction, r.value, r.cumulative_total) for r in rows] == [
        (2, "received", 20, 20),
        (3, "sent", -5, 15),
        (4, "received", 40, 55),
        (5, "received", 40, 95),
    ]


def test_store_account_self_transfer_receipt_first(spark):
    one = frame(
        spark,
        "ledger",
        [dict(seq=1, txn_code="x", date=d("2022-01-01"), sender="RGU", recipient="RGU", type="Food", value=m("9.99"))],
    )
    rows = statements.store_account(one, ["RGU"]).orderBy("cumulative_total").collect()
    assert [(r.direction, r.value, r.cumulative_total) for r in rows] == [("sent", -9, 0), ("received", 9, 9)]


def test_final_total_equals_last_running_total(ledger):
    account = statements.store_account(ledger, ["Papdale"])
    (row,) = statements.final_total(account).collect()
    assert (row.store, row.n_rows, row.final_total) == ("Papdale", 4, 95)


def test_store_receipts_dedupes_codes_first(ledger):
    rows = statements.store_receipts(ledger).orderBy("seq").collect()
    assert [(r.seq, r.amount, r.cumulative_total) for r in rows] == [(2, 20, 20), (4, 40, 60)]


def test_recipient_statement_truncates_per_row(ledger):
    rows = statements.recipient_statement(ledger, "C1").orderBy("seq").collect()
    assert [r.cumulative_total for r in rows] == [30, 35]


def test_voucher_type_statement_one_total_across_parties(ledger):
    rows = statements.voucher_type_statement(ledger, ["Food"]).orderBy("date", "seq").collect()
    assert [(r.seq, r.cumulative_total) for r in rows] == [(1, 30), (2, 50), (3, 55), (9, 58)]


def test_repeat_clients_truncates_after_summing(ledger):
    rows = {r.recipient: r for r in audits.repeat_clients(ledger).collect()}
    assert set(rows) == {"Papdale", "C1"}
    assert (rows["Papdale"].number_issued, rows["Papdale"].total_value) == (4, 108)
    assert (rows["C1"].number_issued, rows["C1"].total_value) == (2, 36)
    assert rows["C1"].dates == ["01/05/2022", "01/06/2022"]


def test_duplicate_codes_lists_dates_day_first(ledger):
    rows = audits.duplicate_codes(ledger).collect()
    assert [(r.txn_code, r["count"], r.dates) for r in rows] == [("d", 2, ["01/02/2022", "02/02/2022"])]


def test_client_awards_keep_null_recipients(ledger):
    seqs = sorted(r.seq for r in analytics.client_awards(ledger).collect())
    assert seqs == [1, 3, 6, 7, 9]


def test_missing_dates(ledger):
    assert [r.seq for r in audits.missing_dates(ledger).collect()] == [6]


def test_total_spend_after_dedupe(ledger):
    (row,) = audits.total_spend(ledger).collect()
    assert row.total_spend == m("117.50")


def test_date_lists_keep_null_elements(ledger):
    rows = {r.sender: r for r in audits.date_lists(ledger).collect()}
    assert rows["Foodbank"].dates == [None, "01/03/2022"]
    assert rows["Foodbank"].n == 2


def test_distinct_values_first_seen_order(ledger):
    rows = audits.distinct_values(ledger, ["type"]).orderBy("position").collect()
    assert [(r.value, r.first_seq, r.position) for r in rows] == [("Food", 1, 1), ("Electricity", 4, 2), ("Cash", 6, 3)]


def test_party_flows_count_both_roles(ledger):
    rows = {r.party: r for r in audits.party_flows(ledger).collect()}
    c1 = rows["C1"]
    assert (c1.n_received, c1.received, c1.n_sent, c1.sent) == (2, m("36.25"), 2, m("27.75"))
    assert c1.net == m("8.50")
    assert (c1.first_date, c1.last_date) == (d("2022-01-05"), d("2026-01-01"))


def test_unknown_stores_after_cleanup(spark):
    rows = frame(
        spark,
        "ledger",
        [
            dict(seq=1, txn_code="s1", txn_type="Spend", recipient="papadale"),
            dict(seq=2, txn_code="s2", txn_type="Spend", recipient="papale"),
            dict(seq=3, txn_code="PSN1_1", recipient=" Papdale"),
            dict(seq=4, txn_code="x", txn_type="Create", recipient="Unknown"),
            dict(seq=5, txn_code=None, txn_type="Spend", recipient=None),
        ],
    )
    got = {r.seq: r.recipient for r in audits.unknown_stores(rows).collect()}
    assert got == {2: "papale", 3: " Papdale", 5: None}


def test_spend_by_keeps_null_group(spark):
    rows = frame(
        spark,
        "ledger",
        [
            dict(seq=1, recipient="Papdale", delivery_method="sms", value=m(5)),
            dict(seq=2, recipient="Unknown", delivery_method="SMS", value=m(7)),
            dict(seq=3, recipient="Charis", delivery_method=None, value=None),
            dict(seq=4, recipient="RGU", delivery_method="App", value=m(1)),
        ],
    )
    got = {r.delivery_method: (r.n, r.total_value) for r in analytics.spend_by(analytics.store_spend(rows)).collect()}
    assert got == {"Text": (2, m(12)), None: (1, None)}


def test_cumulative_curve_one_point_per_day(spark):
    rows = frame(
        spark,
        "ledger",
        [
            dict(seq=1, recipient="C1", date=d("2022-01-01"), value=m("1.90")),
            dict(seq=2, recipient="C2", date=d("2022-01-01"), value=m("2.90")),
            dict(seq=3, recipient="Papdale", date=d("2022-01-01"), value=m(100)),
            dict(seq=4, recipient=None, date=d("2022-01-03"), value=m("-1.50")),
            dict(seq=5, recipient="C1", date=None, value=m(4)),
        ],
    )
    got = [tuple(r) for r in analytics.cumulative_awards(rows).orderBy("date").collect()]
    assert got == [(d("2022-01-01"), 3, 3), (d("2022-01-03"), -1, 2)]


def test_monthly_box_stats_interpolation(spark):
    values = [1, 2, 3, 4, 5, 100]
    rows = frame(
        spark,
        "ledger",
        [dict(seq=i, recipient="Papdale", date=d("2023-05-0%d" % (i + 1)), value=m(v)) for i, v in enumerate(values)],
    )
    spend = analytics.store_spend(rows)
    (stats,) = analytics.monthly_box_stats(spend).collect()
    assert (stats.month, stats.n, stats.q1, stats.median, stats.q3) == (5, 6, 2.0, 3.5, 5.0)
    assert (stats.lower_whisker, stats.upper_whisker) == (1.0, 5.0)
    outliers = analytics.monthly_outliers(spend).collect()
    assert [(r.seq, r.value) for r in outliers] == [(5, m(100))]


def test_box_stats_single_value_and_repeats(spark):
    rows = frame(
        spark,
        "ledger",
        [dict(seq=i, recipient="Unknown", date=d("2021-02-01"), value=m(7)) for i in range(3)]
        + [dict(seq=10, recipient="Charis", date=d("2021-03-01"), value=m(2))],
    )
    got = {r.month: (r.n, r.q1, r.median, r.q3) for r in analytics.monthly_box_stats(analytics.store_spend(rows)).collect()}
    assert got == {2: (3, 7.0, 7.0, 7.0), 3: (1, 2.0, 2.0, 2.0)}


def test_normalise_ledger_whole_values_only(spark):
    rows = frame(
        spark,
        "ledger",
        [
            dict(seq=1, sender="OICCharis", recipient="Papdale stores", delivery_method="email"),
            dict(seq=2, sender="papadale", recipient=" Papdale", delivery_method="Email - In Person"),
            dict(seq=3, sender=None, recipient="papale", delivery_method="sms "),
        ],
    )
    got = {r.seq: (r.sender, r.recipient, r.delivery_method) for r in audits.normalise_ledger(rows).collect()}
    assert got == {
        1: ("OIC Charis", "Papdale", "E-mail"),
        2: ("Papdale", " Papdale", "In Person"),
        3: (None, "papale", "sms "),
    }


def test_transactions_between_inclusive(ledger):
    got = sorted(r.seq for r in statements.transactions_between(ledger, "2022-01-06", "2022-02-01").collect())
    assert got == [2, 3, 4]


def test_tagged_flows_drop_null_values(ledger, spark):
    funding = spark.createDataFrame([(10, d("2022-01-01"), m("9.99"), "OICNew")], "seq bigint, date date, value decimal(18,2), funded_by string")
    got = analytics.tagged_flows(ledger, funding).where(F.col("series") == "Funds").collect()
    assert [(r.source_seq, r.value) for r in got] == [(10, 9)]


def test_single_form_lookups(ledger, spark):
    from aidledger.operators import lookups

    got = {(r.role, r.seq) for r in lookups.party_transactions_on_day(ledger, "C1", "2022-01-06").collect()}
    assert got == {("sent", 2), ("received", 3)}
    (first,) = lookups.allocation_for(
        ledger.withColumn("time", F.lit("10:00")), "Papdale", "Electricity", "2022-02-01", "10:00"
    ).collect()
    assert first.seq == 4


def test_date_positions_match_the_lists(ledger):
    lists = {r.sender: r.dates for r in audits.date_lists(ledger).collect()}
    positions = {}
    for r in audits.date_positions(ledger, "sender").collect():
        positions.setdefault(r.sender, {})[r.position] = r.date
    assert {k: [v[i] for i in sorted(v)] for k, v in positions.items()} == lists


def test_donation_history_with_equal_and_missing_dates(spark):
    rows = [(1, "2024-01-05"), (2, None), (3, "2024-03-01"), (4, "2024-01-05"), (5, None), (6, "1969-12-31")]
    donations = frame(spark, "donations", [{"seq": s, "date": d(day), "funded_by": "Foodbank"} for s, day in rows] + [{"seq": 9, "funded_by": "Other"}])
    found = donation_history(donations, "Foodbank").orderBy("position").collect()
    assert [(r.position, r.seq) for r in found] == [(1, 3), (2, 1), (3, 4), (4, 6), (5, 2), (6, 5)]
