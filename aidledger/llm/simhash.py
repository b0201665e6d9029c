"""Near-copies by SimHash: fingerprints of word shingles that differ in few bits.

Fingerprints within the allowed distance are found by a self-join of binary
tries.  Of six blocks of bits, four changed bits leave at least two untouched,
so each fingerprint goes into fifteen tries, one for every pair of blocks, whose
upper levels are these blocks.  Subtrees below different upper levels need not
meet, which is what spreads the tries over the cluster.  Below them, pairs of
nodes are walked down together; a pair is dropped when the bits that differ so
far exceed the budget, or when everything under both nodes is linked already.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from aidledger.llm.common import add_columns, stored
from aidledger.llm.components import connected_components

SEED = 42
# Node pairs that are walked together; more are put aside and taken in turn.
TOGETHER = 1 << 19
# Patterns that a task gathers before it joins their whole groups.
PATTERNS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, width: int) -> int:
    """SimHash over the hashes of all runs of `width` words, repeats included."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    shingles = [joined[a:b] for a, b in zip(starts, ends[min(width, len(words)) - 1 :].tolist(), strict=False)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """Add the column `fingerprint`, a 64-bit pattern held in a long."""

    def apply(texts: list) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))]

    return add_columns(documents, "text", [StructField("fingerprint", LongType())], lambda: apply)


def tries(distance: int) -> list[list[int]]:
    """Bit orders of the tries: for each choice of two blocks, these first.

    With `distance` + 2 blocks, at least two stay whole under that many changes.
    """
    edges = np.linspace(0, 64, distance + 3).astype(int)
    parts = [list(range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    return [[*parts[i], *parts[j], *(b for k, p in enumerate(parts) if k not in (i, j) for b in p)] for i, j in combinations(range(len(parts)), 2)]


def upper_levels(distance: int) -> list[int]:
    """For each trie, a mask of the bits that form its upper levels."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    masks = [sum(1 << int(b) for b in range(x, y)) for x, y in zip(edges, edges[1:], strict=False)]
    return [masks[i] | masks[j] for i, j in combinations(range(len(masks)), 2)]


def settle(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge groups along links; each element points to the first of its group."""
    while True:
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return parent
        low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]


def linked_groups(patterns: np.ndarray, group: np.ndarray, order: list[int], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Join a trie with itself: patterns and, for each, the first one of its linked group.

    `patterns` are distinct within a `group`; only patterns of one group meet.
    """
    turned = np.zeros(len(patterns), np.uint64)
    for level, bit in enumerate(order):
        turned |= ((patterns >> np.uint64(bit)) & np.uint64(1)) << np.uint64(63 - level)
    place = np.lexsort((turned, group))
    patterns, turned, group = patterns[place], turned[place], group[place]
    bounds = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(group)]
    roots = np.stack([bounds[:-1], bounds[1:]])[:, np.diff(bounds) > 1]
    parent = np.arange(len(patterns))
    # One bit more at a time: what a small budget links, a larger one need not enter.
    for budget in range(1, distance + 1):
        stack = [(0, np.concatenate([roots, roots, np.zeros((1, roots.shape[1]), np.int64)]))]
        change = np.r_[0, np.cumsum(parent[1:] != parent[:-1])]
        while stack:
            level, pairs = stack.pop()
            if pairs.shape[1] > TOGETHER:
                half = pairs.shape[1] // 2
                stack += [(level, pairs[:, :half]), (level, pairs[:, half:])]
                continue
            a0, a1, b0, b1, bits = pairs
            done = (parent[a0] == parent[b0]) & (change[a1 - 1] == change[a0]) & (change[b1 - 1] == change[b0])
            single = (a1 - a0 == 1) & (b1 - b0 == 1)
            left, right = a0[single & ~done], b0[single & ~done]
            near = np.bitwise_count(turned[left] ^ turned[right]) <= budget
            if near.any():
                parent = settle(parent, left[near], right[near])
                change = np.r_[0, np.cumsum(parent[1:] != parent[:-1])]
            a0, a1, b0, b1, bits = pairs[:, ~done & ~single]
            if not len(a0):
                continue
            ones = np.r_[0, np.cumsum((turned >> np.uint64(63 - level)) & np.uint64(1)).astype(np.int64)]
            am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
            own = a0 == b0
            below = np.concatenate(
                [
                    np.stack([a0, am, b0, bm, bits]),
                    np.stack([am, a1, bm, b1, bits]),
                    np.stack([a0, am, bm, b1, bits + 1]),
                    np.stack([am, a1, b0, bm, bits + 1])[:, ~own],
                ],
                axis=1,
            )
            keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
            stack.append((level + 1, below[:, keep]))
    return patterns, patterns[parent]


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links that connect all fingerprints within `distance` bits of each other.

    A task returns one link per fingerprint at most: each to the first of its
    group, not all pairs.
    """
    orders = tries(distance)
    keys = [
        F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("upper"))
        for i, mask in enumerate(upper_levels(distance))
    ]
    spread = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("at")).select("at.trie", "at.upper", "fingerprint")

    def linked(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for trie, part in rows.groupby("trie", sort=True):
            first, second = linked_groups(part["fingerprint"].to_numpy(np.int64).view(np.uint64), part["upper"].to_numpy(np.int64), orders[int(trie)], distance)
            apart = first != second
            yield pd.DataFrame({"a": first[apart].view(np.int64), "b": second[apart].view(np.int64)})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, carried = [], 0, 0
        for batch in batches:
            held.append(batch[batch.duplicated("upper", keep=False) | _at_edge(batch)])
            size += len(held[-1])
            if size > max(PATTERNS_AT_ONCE, 2 * carried):
                # Only the last group can go on in the next batch.
                rows = pd.concat(held)
                last = (rows["trie"] == rows["trie"].iloc[-1]) & (rows["upper"] == rows["upper"].iloc[-1])
                yield from linked(rows[~last])
                held = [rows[last]]
                size = carried = len(held[0])
        if size:
            yield from linked(pd.concat(held))

    return spread.repartition("trie", "upper").sortWithinPartitions("trie", "upper").mapInPandas(join, "a long, b long")


def _at_edge(batch: pd.DataFrame) -> np.ndarray:
    """Rows whose group may go on in the batch before or after."""
    upper = batch["upper"].to_numpy()
    return (upper == upper[0]) | (upper == upper[-1]) if len(upper) else np.zeros(0, bool)


def group_near_copies(documents: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document: doc_id, text_hash, fingerprint, component_id.

    Two texts are linked if their fingerprints differ in at most `distance`
    bits, and a group holds all that can be reached over links.  `component_id`
    is its smallest doc_id (null if it has none).  Null texts, empty texts and
    texts of white space have fingerprint zero.  Repeated rows stay separate rows.
    """
    rows = add_fingerprints(documents.select("doc_id", "text"), width)
    marked = stored(rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"), "simhash-fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(near_links(distinct, distance), "simhash-groups")
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(member.join(smallest, "component").select("fingerprint", "component", "component_id"), "simhash-named")
    return marked.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def keep_one_of_each_group(documents: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """The documents less all but one of each group of near-copies.

    The one with the smallest id stays (documents without an id come last; ties
    go to the smaller hash of text, then of the other columns).
    """
    rank = [F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash")]
    first = (
        group_near_copies(documents, width, distance)
        .groupBy("component")
        .agg(F.min(F.struct(*[c.alias(n) for c, n in zip(rank, "abc", strict=True)])).alias("first"))
        .select(F.col("first.b").alias("kept_id"), F.col("first.c").alias("kept_hash"))
    )
    found = documents.withColumn("kept_hash", F.xxhash64("text")).join(
        stored(first, "simhash-kept").withColumnRenamed("kept_hash", "hash"),
        F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("kept_hash") == F.col("hash")),
    )
    copies = Window.partitionBy("kept_id", "hash").orderBy(F.xxhash64(*documents.columns))
    return found.withColumn("copy", F.row_number().over(copies)).where("copy = 1").select(*[documents[c] for c in documents.columns])
