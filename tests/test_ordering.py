"""Running sums and numbering over blocks against a brute-force version."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aidledger.operators.audits import ranked_dates
from aidledger.operators.ordering import BLOCK, _cells, first_per_key, row_number_by, running_sum
from tests.helpers import frame


def _skewed_rows(n: int = 3000, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        # One hot key holds most rows; a null key and a few cold keys.
        key = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None])
        rows.append((seq, key, rnd.randint(0, 30), rnd.choice([rnd.randint(-50, 50), None])))
    return rows


def _brute(rows):
    totals, out = {}, {}
    for seq, key, day, value in sorted(rows, key=lambda r: (str(r[1]), r[2], r[0])):
        totals[key] = totals.get(key, 0) + (value or 0)
        out[seq] = totals[key]
    return out


@pytest.mark.parametrize("block", [1, 50, 1000, 1 << 20])
def test_running_sum_matches_brute_force(spark, block):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "seq long, k string, day int, v long")
    got = running_sum(df, "v", ["day", "seq"], ["k"], block=block)
    assert {r.seq: r.cumulative_total for r in got.collect()} == _brute(rows)


def test_running_sum_without_key(spark):
    rows = [(i, None, i % 5, i) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq long, k string, day int, v long")
    got = {r.seq: r.cumulative_total for r in running_sum(df, "v", ["day", "seq"], block=16).collect()}
    expect, total = {}, 0
    for seq, _, day, v in sorted(rows, key=lambda r: (r[2], r[0])):
        total += v
        expect[seq] = total
    assert got == expect


def test_row_number_by_hot_key(spark):
    rows = _skewed_rows(1500)
    df = spark.createDataFrame(rows, "seq long, k string, day int, v long")
    got = {r.seq: r.rank for r in row_number_by(df, ["k"], ["seq"], block=100).collect()}
    seen: dict = {}
    for seq, key, _, _ in sorted(rows):
        seen[key] = seen.get(key, 0) + 1
        assert got[seq] == seen[key]


def test_first_per_key_groups_nulls(spark):
    df = spark.createDataFrame([(3, "x", 1), (1, "x", 2), (2, None, 3), (5, None, 4)], "seq long, code string, v int")
    got = sorted((r.seq, r.code, r.v) for r in first_per_key(df, ["code"]).collect())
    assert got == [(1, "x", 2), (2, None, 3)]


def test_running_sum_shuffles_the_rows_once_and_stores_nothing(spark):
    df = spark.range(100).select(F.col("id").alias("seq"), (F.col("id") % 2).alias("k"), (F.col("id") % 3).alias("v"))
    summed = running_sum(df.withColumn("day", F.col("seq") % 5), "v", ["day", "seq"], ["k"])
    plan = summed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "rangepartitioning" not in plan
    assert "ExistingRDD" not in plan
    # Only the window over the rows sorts them by seq, after one exchange on the whole cell.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(_key" in line]
    assert sum("_block" in line and "REPARTITION" not in line for line in exchanges) == 2  # the rows, and the totals per cell


@pytest.mark.parametrize("seed", [1, 2])
def test_match_kth_pairs_like_brute_force(spark, seed):
    from aidledger.operators.wallets import match_kth

    rnd = random.Random(seed)
    keys = ["a", "b", None]
    requests = [(s, rnd.choice(keys), rnd.choice([1, None])) for s in rnd.sample(range(1, 400), 60)]
    rows = [(s, rnd.choice(keys), rnd.choice([1, None]), rnd.randint(1, 9)) for s in rnd.sample(range(1, 400), 80)]
    req_df = spark.createDataFrame(requests, "seq long, k string, j int")
    row_df = spark.createDataFrame(rows, "seq long, k string, j int, v int")
    got = {r.seq: (r.removed_seq, r.removed_v) for r in match_kth(req_df, row_df, ["k", "j"], ["seq", "v"]).collect()}

    expected = {}
    by_key_rows: dict = {}
    for seq, k, j, v in sorted(rows):
        by_key_rows.setdefault((k, j), []).append((seq, v))
    taken: dict = {}
    for seq, k, j in sorted(requests):
        n = taken.get((k, j), 0)
        candidates = by_key_rows.get((k, j), [])
        expected[seq] = candidates[n] if n < len(candidates) else (None, None)
        taken[(k, j)] = n + 1
    assert got == expected


def test_one_hot_key_on_one_day_is_cut_into_blocks(spark):
    df = spark.range(1, 4001).select(F.col("id").alias("seq"), F.lit("Papdale").alias("store"), F.lit(3).alias("day"))
    cells = _cells(df, ["day", "seq"], ["store"], "seq", 500)
    sizes = [r["count"] for r in cells.groupBy("_key", "_period", "_block").count().collect()]
    assert len(sizes) >= 8
    assert max(sizes) <= 500


def test_ranked_dates_shuffle_the_rows_once_and_count_over_blocks(spark):
    # Made-up ledger: a store and a sender with rows in several blocks, and one code used in two of them.
    seqs = [i * (BLOCK // 2) + 1 for i in range(7)]
    rows = [{"seq": s, "txn_code": "twice" if i in (1, 5) else f"once{i}", "recipient": "Papdale", "sender": "F" if i % 2 else None} for i, s in enumerate(seqs)]
    ranked = ranked_dates(frame(spark, "ledger", rows))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    by_item = [line for line in plan.splitlines() if "Exchange hashpartitioning(list" in line and "item#" in line]
    assert len(by_item) == 2  # the rows, and the counts per block
    expected = {("repeat_clients", "Papdale", 7, i + 1, s) for i, s in enumerate(seqs)}
    expected |= {("senders", "F", 3, i + 1, s) for i, s in enumerate(seqs[1::2])}
    expected |= {("duplicate_codes", "twice", 2, 1, seqs[1]), ("duplicate_codes", "twice", 2, 2, seqs[5])}
    assert {(r.list, r.item, r.n, r.position, r.seq) for r in ranked.collect()} == expected
