"""Toxicity, quality and URL scores on small made-up texts."""

from __future__ import annotations

import itertools
import math
import random
import time
from collections import Counter

import numpy as np
import pytest

from aidledger.llm.common import Memo
from aidledger.llm.quality import BLOCK, LAGS, ByteNetwork, score_quality
from aidledger.llm.toxicity import (
    OTHER_LETTER,
    SYMBOL,
    WORD,
    CutWords,
    count_trigrams,
    readings,
    restore,
    restored_words,
    score_toxicity,
    smoothed,
    text_words,
    without_edges,
)
from aidledger.llm.urls import ORDERS, WEIGHT, count_models, host_and_path, judge_urls, log_likelihoods

WORDS = "the river runs past old houses and people walk there every morning with their dogs while birds sing".split()


def sentences(rng: random.Random, n: int, extra: str = "") -> list[str]:
    return [" ".join([*rng.choices(WORDS, k=rng.randrange(8, 30)), *([extra] if extra else []), *rng.choices(WORDS, k=5)]) for _ in range(n)]


@pytest.fixture(scope="module")
def model():
    return smoothed(count_trigrams(["you are a blockhead and a blockhead is stubborn " * 50, "the year 2023 had 365 days " * 20]).astype(float))


def test_disguised_words_are_restored(model):
    assert restore("bl0ckh3ad", model) == "blockhead"
    assert restore("b.l.o.c.k.h.e.a.d", model) == "blockhead"
    assert restore("b l o c k h e a d", model) == "blockhead"
    assert restore("blockheeeeead", model) == "blockhead"
    assert restored_words("blockhead!!", model) == ("blockhead",)
    assert restored_words("2023", model) == ("2023",)
    assert restored_words("...", model) == ()


def test_letters_at_the_edge_and_doubled_ones_are_restored(model):
    assert "idle" in restored_words("!dle", model) and "clown" in restored_words("(lown", model)
    assert restored_words("bloockhead", model) == restored_words("blockkhead", model) == ("blockhead",)
    assert "blockhead" in restored_words("(blockhead)", model)


def test_restored_text_is_the_likeliest_path_of_all(model):
    """Every way to read some short disguised words, scored one by one."""
    for written in ("bl0ck", "b-1-o", "he4dd", "a.@", "sst", "!d1e"):
        best = (-math.inf, "")
        for choice in itertools.product(*[readings(written, i) for i in range(len(written))]):
            text, score, a, b = "".join(c for c, _ in choice), sum(p for _, p in choice), 0, 0
            for char in [*text, None]:
                code = 0 if char is None else SYMBOL.get(char, OTHER_LETTER if char.isalpha() else 0)
                score, a, b = score + model[a, b, code], b, code
            best = max(best, (score, text), key=lambda x: x[0])
        assert restore(written, model) == best[1]


def test_long_runs_inside_a_token_take_linear_time(model):
    start = time.monotonic()
    assert restored_words("a" + "-" * 1_000_000 + "b", model) == restored_words("a" + "-" * 20 + "b", model)
    assert restored_words("block" + "!" * 1_000_000, model) == ("block",)
    assert [without_edges(t) for t in ("(lown)", "a$$$", "a$", "?!!!", "$$$", "x$!!!", "@b@")] == ["lown", "a", "a$", "", "", "x$", "@b@"]
    assert time.monotonic() - start < 10


def test_words_written_apart_are_restored(model):
    words, spaced = Memo(lambda w: restored_words(w, model)), Memo(lambda r: WORD.findall(restore(r, model)))
    # Disguises made up for the test.
    for text in ("b l o c k h e a d.", "b  l  o  c  k  h  e  a  d", "b\nl\no\nc\nk\nh\ne\na\nd", "you block head!", "a bl0 ckh ead is"):
        assert "blockhead" in text_words(text, words, spaced, CutWords(["blockhead"])), text


def test_toxicity_finds_disguised_insults_in_held_out_texts(spark):
    rng = random.Random(1)
    texts = sentences(rng, 150) + sentences(rng, 75, "blockhead") + [None, "", "you bl0ckh3ad", "b l o c k h e a d", "the river"]
    labels = [(i, int(150 <= i < 225)) for i in range(225)] + [(None, 1), (3, None)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'kept' as Score", "1 as other")
    rows = {r.doc_id: r for r in score_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert [rows[i].predicted for i in range(225)] == [int(i >= 150) for i in range(225)]
    assert [rows[i].predicted for i in range(225, 230)] == [0, 0, 1, 1, 0]
    assert rows[0].other == 1 and 0 <= rows[225].score == rows[226].score <= 1


def test_quality_separates_repeated_words_wherever_they_stand(spark):
    rng = random.Random(2)
    good = sentences(rng, 150)
    bad = [" ".join(w for w in rng.choices(WORDS, k=6) for _ in range(12)) for _ in range(150)]
    bad[75:] = [f"{a} {b}" for a, b in zip(sentences(rng, 75), bad[75:], strict=True)]
    late = " ".join(sentences(rng, 20)) + " " + bad[0]
    texts = [*good, *bad, None, "", late]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in score_quality(documents, labels, passes=20).collect()}
    assert sum(rows[i].predicted == int(i < 150) for i in range(300)) >= 295
    assert rows[300].score == rows[301].score and rows[302].predicted == 0


def test_pooling_reads_texts_whole_and_apart():
    network = ByteNetwork()
    long = "x" * 1_300_000
    assert (network.pooled([long + "Zq%9"])[0] > network.pooled([long])[0] + 1e-3).any()
    texts = ["a" * 3, "", "some words", "x" * 600_000 + "end", "été"]
    together = network.pooled(texts)
    assert all((abs(network.pooled([t])[0] - row) < 1e-4).all() for t, row in zip(texts, together, strict=True))


def test_pooling_equals_a_plain_convolution():
    network = ByteNetwork()
    texts = ["", "one", "the cat, the cat, the cat and the dog", "é" * 30 + "\0\0tail"]
    for text, pooled in zip(texts, network.pooled(texts), strict=True):
        data = text.encode()
        data += bytes((len(data) // BLOCK + 2) * BLOCK - len(data))
        inputs = []
        for start in range(0, len(data), BLOCK):
            places = range(start, start + BLOCK)
            letters = [x for i in places for x in network.parts["embedding"][data[i]]]
            same = [sum(i >= lag and data[i] != 0 and data[i] == data[i - lag] for i in places) / BLOCK for lag in range(1, LAGS + 1)]
            inputs.append(letters + same)
        chunks = [np.array(a + b) @ network.parts["filters"] for a, b in itertools.pairwise(inputs)]
        assert np.allclose(np.max(chunks, axis=0), pooled, atol=1e-4)


def test_url_model_equals_plain_counts(spark):
    known = ["a.org/fr/one", "a.org/fr/two", "b.org/fr/é", "", "a.org/fr/one"]
    counts = count_models(spark.createDataFrame([(u, True) for u in known] + [("x.net/win", False)], "address string, allowed boolean"))
    seen = Counter()

    def contexts(url):
        data = bytes(ORDERS) + url.encode() + b"\n"
        return [[(data[i - order : i], data[i : i + 1]) for order in range(ORDERS)] for i in range(ORDERS, len(data))]

    for before, letter in (pair for url in known for orders in contexts(url) for pair in orders):
        seen[before, letter] += 1
        seen[before, None] += 1
    asked = ["a.org/fr/three", "", "x.net/win", "é"]
    for url, found in zip(asked, log_likelihoods(asked, counts[1]), strict=True):
        logs = []
        for orders in contexts(url):
            chance = 1 / 256
            for before, letter in orders:
                chance = (seen[before, letter] + WEIGHT * chance) / (seen[before, None] + WEIGHT)
            logs.append(math.log(chance))
        assert math.isclose(found, sum(logs) / len(logs), rel_tol=1e-9)


def test_scores_of_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert score_toxicity(documents, labels).collect() == score_quality(documents, labels).collect() == []


def test_urls(spark):
    urls = [
        "http://Shop.Example.NET/en/1?x=/de/", "https://example.net/fr/2#a", "ftp://notexample.net/en/", "http://a.org/fr/1", "http://a.org/fr",
        "https://casino-spins.com/win", None, "no scheme", "http://example.net", "http://x.com?u=http://y.net/",
    ]
    many = [f"https://news{i}.org/fr/story-{i}" for i in range(60)] + [f"http://casino-{i}.net/win-{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + many)], "page_id long, url string").selectExpr("*", "'x' as Host")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    rows = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [rows[i].rule for i in range(10)] == ["example.net/en/", "net/", "net/", "org/fr/", None, None, None, None, None, None]
    assert (rows[0].host, rows[0].path, rows[0].verdict, rows[1].verdict) == ("shop.example.net", "/en/1", "allow", "block")
    assert (rows[6].host, rows[7].path, rows[8].path, rows[9].host) == ("", "", "", "x.com")
    assert (rows[5].verdict, rows[4].verdict) == ("block", "allow")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert len(host_and_path(pages["url"])) == 2


def test_urls_told_apart_by_their_query_alone(spark):
    known = [f"http://a.org/fr/{i}?story={i}" for i in range(60)] + [f"http://a.net/fr/{i}?casino=spin{i}" for i in range(60)]
    urls = ["http://a.com/fr/7?story=71", "http://a.com/fr/7?casino=spin71", "a.com?story=33", "a.com?casino=spin33"]
    pages = spark.createDataFrame(list(enumerate(urls + known)), "page_id long, url string")
    rows = {r.page_id: r.verdict for r in judge_urls(pages, {"net/": "block", "org/": "allow"}).collect()}
    assert [rows[i] for i in range(4)] == ["allow", "block", "allow", "block"]
