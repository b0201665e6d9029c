"""Near-copies, benchmark leaks, top-k products, page text and the whole pipeline."""

from __future__ import annotations

import random
import time

import corpus_pipeline
import numpy as np
import xxhash
from pyspark.sql import functions as F

from aidledger.llm.components import connected_components
from aidledger.llm.decontamination import find_leaks, remove_leaks
from aidledger.llm.extraction import main_text
from aidledger.llm.simhash import fingerprint, group_near_copies, keep_one_of_each_group, linked_groups, tries
from aidledger.llm.topk import top_products

QUESTION = "If Maria walks 12 km in 3 hours, how many hours does Maria need for 20 km at that speed?"


def test_fingerprint_bits_are_majorities():
    text = "One two THREE\tfour five\nsix É two three four"
    words = text.replace("One", "one").replace("THREE", "three").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    assert fingerprint(text, 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("two words", 4) == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_trie_join_links_what_brute_force_links():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    near = {int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6))) for c in centres for _ in range(40)}
    values = np.array(sorted(near), np.uint64)
    found, first = linked_groups(values, np.zeros(len(values), np.int64), tries(4)[0], 4)
    label = {int(v): int(v) for v in values}
    for a in values:
        for b in values[np.bitwise_count(values ^ a) <= 4]:
            old, new = sorted((label[int(a)], label[int(b)]))
            label = {k: old if v == new else v for k, v in label.items()}
    groups = {}
    for value, head in zip(found.tolist(), first.tolist(), strict=True):
        groups.setdefault(head, set()).add(value)
    expected = {}
    for value, head in label.items():
        expected.setdefault(head, set()).add(value)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 100), (7, 7), (200, 100)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), "test-components").collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(31)} | {100: 100, 101: 100, 200: 100} or {
        r.node: r.component for r in rows
    } == {i: 0 for i in range(1, 31)} | {101: 100, 200: 100}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(400)]
        for _ in range(12):
            # Each text differs from the one before it by a few words, so groups are chains.
            for _ in range(rng.randrange(4)):
                words[rng.randrange(400)] = f"x{rng.randrange(500)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    prints = [fingerprint(t, 4) for t in texts]
    component = list(range(len(texts)))
    near = [(a, b) for a in component for b in component[:a] if (prints[a] ^ prints[b]).bit_count() <= 4]
    for a, b in near:
        low, high = sorted((component[a], component[b]))
        component = [low if c == high else c for c in component]
    assert 12 < len(set(component)) < 120
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in group_near_copies(documents).collect()} == dict(enumerate(component))


def test_near_copies_and_the_one_that_stays(spark):
    rng = random.Random(3)
    long = " ".join(f"word{rng.randrange(10_000)}" for _ in range(3000))
    rows = [(5, long), (3, long + " tail"), (9, long), (4, "something else"), (8, None), (7, ""), (4, "something else"), (None, long)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fingerprint")
    groups = {(r.doc_id, r.component_id) for r in group_near_copies(documents).collect()}
    assert groups == {(5, 3), (3, 3), (9, 3), (None, 3), (4, 4), (8, 7), (7, 7)}
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 7]
    assert group_near_copies(documents.limit(0)).collect() == []


def test_changed_values_are_found_only_if_consistent(spark):
    benchmark = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, "too short"), (3, None), (None, QUESTION)], "item_id long, text string")
    changed = QUESTION.replace("Maria", "Jonas").replace("12", "15").replace("20", "30")
    rows = [(1, f"Well. {QUESTION} Yes."), (2, f"Try: {changed}"), (3, "Try: " + changed.replace("does Jonas", "does Petra")), (4, None), (5, ""), (None, QUESTION), (1, f"Well. {QUESTION} Yes.")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as item_id")
    leaks = {(r.doc_id, r.item_id, r.changed_values) for r in find_leaks(documents, benchmark).collect()}
    assert leaks == {(1, 1, 0), (2, 1, 3), (None, 1, 0)}
    assert sorted(r.doc_id for r in remove_leaks(documents, benchmark).collect()) == [3, 4, 5]
    assert find_leaks(documents.limit(0), benchmark).collect() == find_leaks(documents, benchmark.limit(0)).collect() == []


def test_copies_with_a_word_put_in_or_left_out_are_found(spark):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    texts = [
        QUESTION.replace("how many", "then how many"),
        QUESTION.replace("how many hours", "how many"),
        QUESTION.replace("Maria", "Anna Lena"),
        "So we ask how many hours does Maria need for the rest of it.",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = {(r.doc_id, r.first_word, r.last_word, r.changed_values) for r in find_leaks(documents, benchmark).collect()}
    assert leaks == {(0, 0, 20, 0), (1, 0, 18, 0), (2, 0, 21, 1)}


def test_copies_with_other_names_or_in_other_letter_case_are_found(spark):
    question = "Tom has 5 apples. Ann gives him 3 apples. Sue takes 2 apples. How many apples does Tom have?"
    benchmark = spark.createDataFrame([(1, question), (2, QUESTION)], "item_id long, text string")
    renamed = question.replace("Tom", "Ben").replace("Ann", "Eva").replace("Sue", "Kim")
    texts = [renamed, question.upper(), question.title(), question.lower(), QUESTION.upper().replace("12", "15"), QUESTION.title()]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = {(r.doc_id, r.item_id, r.changed_values) for r in find_leaks(documents, benchmark).collect()}
    assert leaks == {(0, 1, 3), (1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 2, 1), (5, 2, 0)}


def test_numbers_may_change_one_by_one(spark):
    question = "A shop sells pens in boxes of 4 and Maria buys 4 boxes in 1 hour, then 6 more in 2 hours. How many pens does Maria have?"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [
        question.replace("of 4", "of 5").replace("buys 4", "buys 7"),
        question.replace("then 6", "then 4"),
        question.replace("1 hour,", "3 hours,"),
        question.replace("Maria buys", "Petra buys").replace("does Maria", "does Jonas"),
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in find_leaks(documents, benchmark).collect()} == {0, 1, 2}


def test_long_runs_of_names_and_numbers(spark):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    texts = ["Maria " * 50_000 + QUESTION, ",".join(["12"] * 50_000) + ". " + QUESTION, "Maria " * 50_000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.changed_values) for r in find_leaks(documents, benchmark).collect()} == {(0, 0), (1, 0)}


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [[float(np.float32(x)) for x in rng.normal(0, 0.2, 8)] for _ in range(300)]
    vectors[7] = vectors[8]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(5, vectors[5]), (900, None), (901, [None, 1.0]), (902, [float("nan")] * 8), (None, vectors[0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(1024 * np.array(vectors)).astype(int)
    want = {
        (q, rank + 1, int(v), int(whole[q] @ whole[v]))
        for q in range(0, 300, 100)
        for rank, v in enumerate([v for v in np.lexsort((np.arange(300), -(whole @ whole[q]))) if v != q][:10])
    }
    assert {tuple(r) for r in top_products(frame, F.col("vec_id") % 100 == 0).collect()} == want
    # Blocks of 16 vectors and of one query: results of many blocks are merged.
    assert {tuple(r) for r in top_products(frame, F.col("vec_id") % 100 == 0, vector_bytes=1024, query_bytes=64).collect()} == want
    assert top_products(frame.limit(0), F.col("vec_id") % 100 == 0).collect() == []


def test_an_id_with_several_vectors_counts_with_its_best(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [x / 8, 1.0]) for x in range(8)] + [(2, [0.5, 0.0]), (3, [-1.0, 9.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for size in (32, 1 << 20):
        found = top_products(frame, F.col("vec_id") == 0, k=2, scale=8, vector_bytes=size).orderBy("rank").collect()
        assert [tuple(r) for r in found] == [(0, 1, 1, 56), (0, 2, 2, 32)]


def test_main_text():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>A  title</h1></header><p><b>Fish &amp; chips<br>now.<p>Ok</p>
    <aside>Ad</aside><form>Name <input></form><div id=comments><p>First!</p></div></article><div class=sidebar>More</div><footer>&copy; us</footer>"""
    assert main_text(page) == "A title\n\nFish & chips now.\n\nOk"
    plain = "<div><a href=1>one</a> <a href=2>two</a></div><p>" + "the cat and the dog sat in the sun with a bird. " * 3 + "</p><p>Yes.</p>"
    assert main_text(plain).endswith("\n\nYes.") and "one" not in main_text(plain)
    assert main_text(None) == main_text("") == main_text("<nav>x") == ""


def test_main_text_loses_nothing_of_an_article():
    assert main_text("<article><p title=don't>one's text is here</p></article>") == "one's text is here"
    assert main_text('<article><p>First.</p><p><a href="/x">See the whole report</a></p></article>') == "First.\n\nSee the whole report"
    russian = "Это длинный текст без служебных слов других языков, и он должен остаться на месте целиком."
    assert main_text(f"<div><a href=1>раз</a> <a href=2>два</a></div><p>{russian}</p>") == russian
    assert main_text('<article><p a="x>y" b=\'>\'>Quoted > signs</p>5 < 6 <b') == "Quoted > signs\n\n5 < 6 <b"


def test_main_text_of_broken_pages_takes_linear_time():
    start = time.monotonic()
    assert main_text("<p>Text</p>" + "<a " * 350_000).startswith("Text")
    main_text("<p>Text</p>" + "<a " * 350_000 + ">")
    main_text("<p>Text</p>" + '<a b="' * 200_001 + ">")
    assert time.monotonic() - start < 20


def test_pipeline_keeps_the_documents_columns(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr("*", "7 as Score")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, sf_small)
        assert kept.columns == documents.columns, name
        assert 0 < kept.count() <= documents.count()
