"""Feed parsing and harmonisation on hand-made feed rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aidledger.functions import parse_amount, parse_feed_date, product_delivery
from aidledger.operators import audits, feeds
from tests.helpers import d, frame, m


def test_parse_feed_date(spark):
    texts = ["3/2/2021", "03/02/2021", "31/02/2023", "3/2/21", "unknown", "", None, " 3/2/2021", "12345/1/2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(parse_feed_date("t").alias("x")).collect()]
    assert got == [d("2021-02-03"), d("2021-02-03"), None, None, None, None, None, None, None]


def test_parse_amount(spark):
    texts = ["30", "30.00", " 25", "£30", "thirty", "", None, "-4.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(parse_amount("t").alias("x")).collect()]
    assert got == [m(30), m(30), m(25), None, None, None, None, m("-4.50")]


def test_product_delivery(spark):
    names = ["Tesco Voucher Email", "Paypoint Energy sms", "Tesco Voucher ['Email']", "Voucher", None, "Tesco  Voucher  App "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.x for r in df.select(product_delivery("n").alias("x")).collect()]
    assert got == ["Email", "sms", "Email", None, None, "App"]


def _feeds(spark):
    vouchers = frame(
        spark,
        "voucher_feed",
        [dict(seq=1, voucher_code="PSN1", date_allocated="3/2/2021", date_collected="01/02/2021", funded_by="OIC",
              store="Papdale", type="Electricity", urn="C1", value="30")],
    )
    provider = frame(
        spark,
        "provider_feed",
        [
            dict(seq=1, payment_id="P1", payment_date="04/02/2021 10:15", product_name="Tesco Voucher Email", cost="25",
                 admin_fee="1.00", vat="0.20", urn="C2"),
            dict(seq=2, payment_id="P2", payment_date="05/02/2021 09:00", product_name="Shop Credit", credit="500"),
            dict(seq=3, payment_id="P3", payment_date="01/02/2021 00:00", product_name="Starting Balance"),
        ],
    )
    referrals = frame(
        spark,
        "referral_feed",
        [dict(seq=1, reference_number="R1", date_submitted="31/02/2021", award_value="49", delivery_method="sms", urn="C3")],
    )
    return vouchers, provider, referrals


def test_voucher_legs_use_allocation_date(spark):
    vouchers, _, _ = _feeds(spark)
    legs = {r.txn_code: r for r in feeds.voucher_to_ledger(vouchers).collect()}
    assert set(legs) == {"PSN1", "PSN1_1"}
    assert (legs["PSN1"].sender, legs["PSN1"].recipient) == ("OIC", "C1")
    assert (legs["PSN1_1"].sender, legs["PSN1_1"].recipient, legs["PSN1_1"].seq) == ("C1", "Papdale", 10**15 + 1)
    assert {r.date for r in legs.values()} == {d("2021-02-03")}
    (late,) = audits.used_before_allocated(vouchers).collect()
    assert late.days_until_used == -2


def test_provider_legs_carry_admin_cost(spark):
    _, provider, _ = _feeds(spark)
    legs = {r.txn_code: r for r in feeds.provider_to_ledger(feeds.provider_payments(provider)).collect()}
    assert set(legs) == {"P1", "P1_1"}
    for leg in legs.values():
        assert (leg.type, leg.delivery_method, leg.time, leg.admin_cost) == ("Food", "Email", "10:15", m("1.20"))
    (top_up,) = feeds.provider_funding(provider).collect()
    assert (top_up.date, top_up.value, top_up.funded_by) == (d("2021-02-05"), m(500), "CharisOIC")


def test_referral_award_leg(spark):
    _, _, referrals = _feeds(spark)
    (leg,) = feeds.referral_to_ledger(referrals).collect()
    assert (leg.sender, leg.recipient, leg.type, leg.date, leg.txn_code) == ("FuelBank", "C3", "Electricity", None, "R1")


def test_harmonised_counts_and_funding_total(spark):
    vouchers, provider, referrals = _feeds(spark)
    assert feeds.harmonised_ledger(vouchers, provider, referrals).count() == 5
    funding = feeds.all_funding(vouchers, provider, referrals)
    assert funding.count() == 3
    assert funding.agg(F.sum("value")).first()[0] == m(579)


def test_outer_merge_multiplies_equal_rows(spark):
    schema = "date date, value decimal(18,2), funded_by string"
    a = spark.createDataFrame([(d("2021-01-01"), m(5), "X")] * 2 + [(None, None, "Y")], schema)
    b = spark.createDataFrame([(d("2021-01-01"), m(5), "X")] * 3 + [(None, None, "Y")], schema)
    c = spark.createDataFrame([(None, None, "Y")] * 2 + [(d("2021-01-02"), m(1), "Z")], schema)
    got = feeds.outer_merge_funding(a, b, c).groupBy("funded_by").count().collect()
    # X: 2*3 = 6 (absent from c); Y: (1*1)*2 = 2; Z: 1.
    assert {r.funded_by: r["count"] for r in got} == {"X": 6, "Y": 2, "Z": 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outer_merge_funding_matches_brute_force(spark, data_root, folder):
    import collections

    from aidledger.plans import reports
    from aidledger.sources import Tables

    t = Tables(spark, str(data_root / folder))
    trip = ["date", "value", "funded_by"]
    counts = [
        collections.Counter(tuple(r) for r in frame_.select(*trip).collect())
        for frame_ in (
            feeds.voucher_funding(t.voucher_feed()),
            feeds.provider_funding(t.provider_feed()),
            feeds.referral_funding(t.referral_feed()),
        )
    ]

    def merged(x, y):
        return x * y if x > 0 and y > 0 else x + y

    expected = collections.Counter()
    for key in set().union(*counts):
        expected[key] = merged(merged(counts[0][key], counts[1][key]), counts[2][key])
    got = collections.Counter(tuple(r) for r in reports.outer_merge_funding(spark, str(data_root / folder)).collect())
    assert got == +expected


def test_parse_feed_date_against_python_rules(spark):
    import datetime
    import random
    import re

    rnd = random.Random(11)
    texts = []
    for _ in range(400):
        day, month, year = rnd.randint(0, 35), rnd.randint(0, 14), rnd.randint(1000, 9999)
        pad = rnd.random() < 0.5
        text = f"{day:02d}/{month:02d}/{year}" if pad else f"{day}/{month}/{year}"
        if rnd.random() < 0.2:
            text = rnd.choice([text + " ", "x" + text, text.replace("/", "-"), text[:-2], f"{day}/{month}/{year % 100}"])
        texts.append(text)

    def expected(text):
        if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
            return None
        d_, m_, y_ = (int(p) for p in text.split("/"))
        try:
            return datetime.date(y_, m_, d_)
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(parse_feed_date("t").alias("x")).collect()]
    assert got == [expected(t) for t in texts]
