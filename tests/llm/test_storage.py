"""Token shards, web archives and the token automaton: exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from aidledger.llm.bpe import TokenAutomaton, encode_and_decode
from aidledger.llm.shards import ENTRY, build_levels, find, pack_bucket, read_documents, slots, stored_keys, told_apart, unpack_bucket, write_shards
from aidledger.llm.warc import gzip_member, inflated, parse, read_archives, record, write_archives

TEXTS = ["Hello  world's 12 books.\nNew line", None, "", "a\n \nb   c", "same", "same", "Été ΣΑΣ 漢字 🙂 <|endoftext|> x", "word " * 3000, " lead"]


@pytest.fixture(scope="module")
def definitions():
    return {n: Path(os.environ["TOKENIZER_DIR"], n).read_text(encoding="utf-8") for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def test_automaton_finds_the_same_tokens_as_merging():
    rng = random.Random(4)
    for _ in range(30):
        vocabulary = {s: i for i, s in enumerate(["a", "b", "c", "a</w>", "b</w>", "c</w>"])}
        merges = []
        while len(merges) < 12:
            u, v = rng.choice([s for s in vocabulary if not s.endswith("</w>")]), rng.choice(list(vocabulary))
            if u + v not in vocabulary:
                vocabulary[u + v] = len(vocabulary)
                merges.append((u, v))
        automaton = TokenAutomaton(vocabulary, merges)
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randrange(1, 12)))
            parts = [*word[:-1], word[-1] + "</w>"]
            for u, v in merges:
                i = 0
                while i < len(parts) - 1:
                    if (parts[i], parts[i + 1]) == (u, v):
                        parts[i : i + 2] = [u + v]
                    i += 1
            assert [automaton.labels[t] for t in automaton.encode(word)] == parts


def test_ids_and_decoded_text_equal_the_tokenizers(spark, definitions):
    reference = Tokenizer.from_str(definitions["word_bpe_49k.json"])
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "0 as IDS")
    for row in encode_and_decode(frame, definitions["word_bpe_49k.json"]).collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, reference.decode(ids, skip_special_tokens=False))
    assert encode_and_decode(frame.limit(0), definitions["word_bpe_49k.json"]).collect() == []


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    levels = build_levels(keys)
    assert sorted(slots(keys, levels)) == list(range(5000))
    assert len(build_levels(keys[:0])) == 0


def test_shards_round_trip(spark, definitions, tmp_path):
    reference = Tokenizer.from_str(definitions["byte_bpe_50k.json"])
    ids = [5, 3, 9, None, 7, 7, -2, 11, 20]
    frame = spark.createDataFrame(list(zip(ids, TEXTS, strict=True)), "doc_id long, text string")
    path = str(tmp_path / "shards")
    write_shards(frame, definitions["byte_bpe_50k.json"], path)
    rows = {(r.doc_id, r.copy): r for r in read_documents(stored_keys(spark, path), path).collect()}
    start = 0
    for doc_id, copy, text in sorted([(i, int(k == 5), t) for k, (i, t) in enumerate(zip(ids, TEXTS, strict=True))], key=lambda x: (x[0] is not None, x[0] or 0, x[1])):
        want = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        row = rows.pop((doc_id, copy))
        assert (row.start, row.n_tokens, row.ids) == (start, len(want), want)
        assert row.ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)
    assert not rows
    unknown = spark.createDataFrame([(1000 + i, 0) for i in range(50)], "doc_id long, copy int")
    assert find(unknown, path).count() == 0
    empty = str(tmp_path / "empty")
    write_shards(frame.limit(0), definitions["byte_bpe_50k.json"], empty)
    assert read_documents(stored_keys(spark, empty), empty).collect() == []


def test_archives_round_trip(spark, tmp_path):
    page, other = "<p>é</p>" * 200, "<p>short</p>"
    pages = [(1, "http://a/1", page), (2, "http://a/2\r\nX: y", page), (3, None, page), (4, "u", other), (5, "u", other), (6, "u", None), (None, "u", page), (3, None, page)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    rows = read_archives(spark, write_archives(frame, path), path).collect()
    found = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows)
    data = {i or 0: (h or "").encode() for i, _, h in pages}
    kinds = {0: ("revisit", 3), 1: ("revisit", 3), 2: ("revisit", 3)}
    assert found == sorted((i or 0, *kinds.get(i or 0, ("response", None)), len(data[i or 0]), hashlib.sha1(data[i or 0]).hexdigest()) for i, _, _ in pages)
    assert {r.page_id: bytes(r.payload) for r in rows if r.page_id in (4, 6)} == {4: other.encode(), 6: b""}
    assert read_archives(spark, write_archives(frame.limit(0), str(tmp_path / "none")), str(tmp_path / "none")).collect() == []


def test_reader_rejects_broken_archives(tmp_path):
    member = gzip_member(record(1, "u", b"body", None, False, "2024-01-01T00:00:00Z"))
    (tmp_path / "x").write_bytes(member + member)
    with open(tmp_path / "x", "rb") as file:
        assert [parse(m)[1].endswith(b"\r\n\r\nbody") for m in inflated(file)] == [True, True]
    (tmp_path / "x").write_bytes(member[:-12])
    with open(tmp_path / "x", "rb") as file, pytest.raises(ValueError, match="ends inside"):
        list(inflated(file))
    with pytest.raises(ValueError, match="not as long"):
        parse(record(1, "u", b"body", None, False, "d") + b"more")


def test_keys_of_equal_hash_share_a_bucket():
    keys = np.array([7, 7, 7, 8, 9], np.uint64)
    entries = np.zeros(5, ENTRY)
    entries["fingerprint"], entries["place"] = [11, 12, 13, 14, 15], range(5)
    seed, levels, ordered = unpack_bucket(pack_bucket(keys, entries))
    assert seed > 0 and ordered[slots(told_apart(keys, entries["fingerprint"], seed), levels)]["place"].tolist() == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError):
        pack_bucket(keys[:2], entries[[0, 0]])
