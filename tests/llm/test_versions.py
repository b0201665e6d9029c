"""Version fingerprints: differing parts against plain sets."""

from __future__ import annotations

import random

import numpy as np

from aidledger.llm.versions import LONGEST_PART, Sketched, compare_versions, cut_into_parts, differences, digests


def digest_set(text: str) -> set[int]:
    return set(digests(*cut_into_parts([text])).tolist())


def test_differences_equal_those_of_plain_sets():
    rng = random.Random(1)
    first, second = [], []
    for size in [0, 1, 5, 40, 300, 5000] * 8:
        words = [f"w{rng.randrange(400)}" for _ in range(size)]
        first.append(" ".join(words))
        for _ in range(rng.choice([0, 1, size // 10, size]) if size else 0):
            words[rng.randrange(size)] = rng.choice(["new", "x\ny"])
        second.append(" ".join(words))
    # Small tables get stuck on most rows at first, so that larger ones are tried too.
    for cells in (6, 48):
        removed, added = differences(Sketched(first), Sketched(second), cells)
        for a, b, gone, new in zip(first, second, removed, added, strict=True):
            old_parts, new_parts = digest_set(a), digest_set(b)
            assert set(gone.tolist()) == old_parts - new_parts and set(new.tolist()) == new_parts - old_parts


def test_parts_hold_all_words_of_their_text():
    texts = ["one two  three\nfour\r\n\n" + "loop " * 100, "", None, " \n", "x", "a\nb\nc", "loop"]
    found, text = cut_into_parts(texts)
    for number, own in enumerate(texts):
        mine = [part for part, of in zip(found, text, strict=True) if of == number]
        assert b" ".join(mine).decode().split() == (own or "").split()
        assert all(len(part.split()) <= LONGEST_PART and b"\n" not in part for part in mine)
    assert [part for part, of in zip(found, text, strict=True) if of == 5] == [b"a", b"b", b"c"]
    assert len(np.unique(digests([b"a", b"b", b"a", b"a"], np.zeros(4, int)))) == 4


def test_odd_versions(spark):
    long = " ".join(f"word{i}" for i in range(100_000))
    rows = [(1, long, long + " end"), (1, long, long + " end"), (2, None, ""), (3, "", "some words"), (None, "same words", "same words")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, newer string").selectExpr("*", "7 as fingerprint", "8 as other")
    result = compare_versions(frame, "text", ["newer"])
    assert result.columns == ["doc_id", "other", "fingerprint", "newer_fingerprint", "newer_removed", "newer_added", "newer_likeness"]
    found = {r.doc_id: r for r in result.collect()}
    assert 0.999 < found[1].newer_likeness < 1 and len(found[1].newer_added) <= 2
    assert found[2].newer_likeness == 1 and found[2].fingerprint == found[2].newer_fingerprint == found[3].fingerprint
    assert found[3].newer_likeness == 0 and found[3].newer_removed == []
    assert found[None].newer_likeness == 1 and found[None].fingerprint == found[None].newer_fingerprint
    assert compare_versions(frame.limit(0), "text", ["newer"]).collect() == []
