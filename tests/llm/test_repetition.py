"""Periodic runs against a search of every stretch, and odd texts."""

from __future__ import annotations

import random

import numpy as np

from aidledger.llm.repetition import COVER, PERIOD, STEPS, CommonExtension, add_runs, runs_of_texts


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of each run, by trying every period from every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_cover_meets_every_pair_of_places():
    assert all(np.isin((r + STEPS[r, s]) % PERIOD, COVER) and np.isin((s + STEPS[r, s]) % PERIOD, COVER) for r in range(PERIOD) for s in range(PERIOD))


def test_common_extension_equals_plain_comparison():
    rng = np.random.default_rng(2)
    words = np.r_[np.tile(rng.integers(0, 3, 70), 6), rng.integers(0, 2, 300), 9]
    left, right = rng.integers(0, len(words), (2, 4000))
    left, right = left[left != right], right[left != right]
    plain = []
    for i, j in zip(left, right, strict=True):
        n = 0
        while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
            n += 1
        plain.append(n)
    assert CommonExtension(words)(left, right).tolist() == plain


def test_runs_equal_a_search_of_every_stretch():
    rng = random.Random(7)
    texts = []
    for _ in range(600):
        size, letters = rng.randrange(90), rng.choice([1, 2, 3, 40])
        words = [f"w{rng.randrange(letters)}" for _ in range(size)]
        if size > 8 and rng.random() < 0.6:
            start, period = rng.randrange(size // 2), rng.randrange(1, size // 4)
            words = words[:start] + [words[start + i % period] for i in range(size - start)]
        texts.append(" ".join(words))
    runs, collapsed = (x.to_pylist() for x in runs_of_texts(texts, 6))
    for text, found, short in zip(texts, runs, collapsed, strict=True):
        words = text.split()
        expected = all_runs(words)
        assert [tuple(r.values()) for r in found] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert short == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_texts_and_long_loops(spark):
    long = "so it goes on " * 60_000
    rows = [(1, long), (1, long), (2, None), (3, ""), (None, " \n\t"), (4, "a a a a a a"), (5, "é é\té\né é  é")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as Runs", "'x' as collapsed")
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in add_runs(documents).collect()), key=lambda r: r[0])
    assert found[0] == (0, [], "")
    assert found[1] == found[2] == (1, [(0, 240_000, 4)], "so it goes on")
    assert found[3:] == [(2, [], ""), (3, [], ""), (4, [], "a a a a a a"), (5, [(0, 6, 1)], "é")]
    assert add_runs(documents.limit(0)).collect() == []
