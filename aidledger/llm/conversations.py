"""Repair chats into well-formed turns, by the cheapest edits, with an audit of them.

A well-formed chat is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Edits go through the rows in order: keep (K),
rerole to user or assistant (R), delete (D), insert an empty turn (I).  Of the
cheapest ways the one whose letters come first in the alphabet is taken.

The search keeps one best audit per state of the grammar.  Audits that begin
alike share their beginning: each is a node that points to the one before it.
Nodes also point 2, 4, 8 ... steps back and carry a hash of all letters so far, so
the first difference of two audits of equal cost is found by halving, and what the
hashes call equal is checked letter by letter.

Only one letter per row travels to the task that searches; texts do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from aidledger.llm.common import ROWS_AT_ONCE, Memo, add_columns

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"
# One letter per row: its role (system, user, assistant, other) as it is, cut off at the end, or to be deleted.
ROLES = "suax"
OUTLINE = ("suax", "SUAX", "1234")
COSTS = {"R": 3, "D": 4, "I": 3}
CUT_OFF_COST = 3
ALLOWED_PAIRS = ("su", "ua", "au")
# States of the grammar: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
# Turn numbers whose rows are put in order together.
TURNS_AT_ONCE = 1024
# Rows after which the beginning that all audits share is put away.
ROWS_BETWEEN_CUTS = 4096
ROW = "conv_id long, place long, turn long, role string, text string, edit string"


class Audits:
    """Strings that grow at the end and share their beginnings; node 0 is the empty one."""

    def __init__(self, modulus: int = (1 << 61) - 1):
        self.modulus = modulus
        self.letters, self.sizes, self.hashes, self.back = [""], [0], [0], [[]]
        # Nodes found to hold the same string point to one of them.
        self.same = [0]

    def add(self, node: int, letter: str) -> int:
        new = len(self.letters)
        back, level = [node], 0
        while len(further := self.back[back[level]]) > level:
            back.append(further[level])
            level += 1
        self.letters.append(letter)
        self.sizes.append(self.sizes[node] + 1)
        self.hashes.append((self.hashes[node] * 1_000_003 + ord(letter)) % self.modulus)
        self.back.append(back)
        self.same.append(new)
        return new

    def at_size(self, node: int, size: int) -> int:
        """The beginning of a string with `size` letters."""
        while rest := self.sizes[node] - size:
            node = self.back[node][rest.bit_length() - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether string `a` comes before string `b` in the alphabet."""
        size = min(self.sizes[a], self.sizes[b])
        x, y = self.at_size(a, size), self.at_size(b, size)
        if self.hashes[x] != self.hashes[y]:
            for level in range(size.bit_length() - 1, -1, -1):
                if level < len(self.back[x]) and self.hashes[self.back[x][level]] != self.hashes[self.back[y][level]]:
                    x, y = self.back[x][level], self.back[y][level]
            order = (self.letters[x], self.letters[y])
            x, y = self.back[x][0], self.back[y][0]
        else:
            order = (self.sizes[a], self.sizes[b])
        return self._checked(x, y, order)

    def _checked(self, x: int, y: int, order: tuple) -> bool:
        """Compare two strings of equal hash letter by letter; an earlier difference overrules `order`."""
        pairs = []
        while (p := self._first(x)) != (q := self._first(y)):
            if self.letters[x] != self.letters[y]:
                order, pairs = (self.letters[x], self.letters[y]), []
            else:
                pairs.append((max(p, q), min(p, q)))
            x, y = self.back[x][0], self.back[y][0]
        for late, early in pairs:
            self.same[late] = early
        return order[0] < order[1]

    def _first(self, node: int) -> int:
        while self.same[node] != node:
            self.same[node] = self.same[self.same[node]]
            node = self.same[node]
        return node

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.back[node][0]
        return "".join(reversed(letters))

    def cut(self, nodes: dict[int, int]) -> tuple[str, "Audits", dict[int, int]]:
        """Split off what all `nodes` begin with: that text, and the rest in new audits."""
        chains = set()
        tips = set(nodes.values())
        while len(tips) > 1:
            last = max(tips)
            chains.add(last)
            tips = tips - {last} | {self.back[last][0]}
        (root,) = tips
        rest, moved = Audits(self.modulus), {root: 0}
        for node in sorted(chains - {root}):
            moved[node] = rest.add(moved[self.back[node][0]], self.letters[node])
        return self.text(root), rest, {state: moved[node] for state, node in nodes.items()}


def audit_outline(outline: str, modulus: int = (1 << 61) - 1) -> tuple[int, str]:
    """Cost and letters of the best repair of a chat, given one letter for each row (see OUTLINE)."""
    audits, settled = Audits(modulus), []
    best = {START: (0, 0)}  # state: cost, node

    def offer(table: dict, state: int, cost: int, node: int, letter: str) -> bool:
        held = table.get(state)
        if held and held[0] < cost:
            return False
        new = audits.add(node, letter)
        if held and held[0] == cost and not audits.before(new, held[1]):
            return False
        table[state] = (cost, new)
        return True

    def with_inserted(table: dict) -> dict:
        waiting = sorted(table, key=lambda s: table[s][0])
        while waiting:
            state = waiting.pop(0)
            cost, node = table[state]
            after = ASSISTANT if state == USER else USER
            if offer(table, after, cost + COSTS["I"], node, "I"):
                waiting.append(after)
        return table

    best = with_inserted(best)
    for number, letter in enumerate(outline, 1):
        kind = next(i for i, letters in enumerate(OUTLINE) if letter in letters)
        role = ROLES[OUTLINE[kind].index(letter)]
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + COSTS["D"], node, "D")
            if kind < 2:
                extra = CUT_OFF_COST * kind
                if state in NEXT[role]:
                    offer(after, NEXT[role][state], cost + extra, node, "K")
                offer(after, ASSISTANT if state == USER else USER, cost + COSTS["R"] + extra, node, "R")
        best = with_inserted(after)
        if number % ROWS_BETWEEN_CUTS == 0:
            text, audits, nodes = audits.cut({s: node for s, (_, node) in best.items()})
            settled.append(text)
            best = {s: (cost, nodes[s]) for s, (cost, _) in best.items()}
    ends = [best[s] for s in (START, ASSISTANT) if s in best]
    cost, node = ends[0]
    for other, end in ends[1:]:
        if other < cost or (other == cost and audits.before(end, node)):
            cost, node = other, end
    return cost, "".join([*settled, audits.text(node)])


def in_order() -> list[F.Column]:
    """Rows of a chat by turn (null first); rows of one turn by role and a hash of the text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text")]


def prepared(rows: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)


def audit_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every chat, one row for each conv_id.

    Columns: gaps (turn numbers missing between the first and the last), blank,
    duplicate and truncated (rows by their first fault: nothing but white space,
    role and text seen earlier, no end of sentence), illegal (neighbouring roles
    that may not follow each other), cost and audit.  Null roles and texts count
    as one space.  Rows of equal turn are ordered by role and text hash.
    """
    ended = F.rtrim("text", F.lit(WHITE_SPACE))
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(F.col("empty"), "blank").when(F.col("time_seen") > 1, "duplicate").when(F.col("open"), "truncated")
    small = prepared(rows).select(
        "conv_id",
        "turn",
        "role",
        F.xxhash64("text").alias("hash"),
        F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"),
        (ended == "").alias("empty"),
        (~(ended.endswith(".") | ended.endswith("!") | ended.endswith("?"))).alias("open"),
    )
    role = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), F.translate(role, *OUTLINE[::2]))
        .when(F.col("fault") == "truncated", F.upper(role))
        .otherwise(role)
    )
    blocks = (
        small.withColumn("time_seen", F.row_number().over(seen))
        .withColumn("fault", fault)
        .groupBy("conv_id", F.floor(F.col("turn") / TURNS_AT_ONCE).alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "hash", "time_seen", letter.alias("letter")))).alias("rows"),
            F.min("turn").alias("low"),
            F.max("turn").alias("high"),
            *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        )
        .withColumn("turns", F.size(F.array_compact(F.array_distinct("rows.turn"))))
        .withColumn("outline", F.array_join("rows.letter", ""))
    )
    chats = blocks.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("block", "outline")))["outline"], "").alias("outline"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    fields = [StructField("illegal", LongType()), StructField("cost", LongType()), StructField("audit", StringType())]

    def prepare():
        known = Memo(lambda outline: (illegal_pairs(outline), *audit_outline(outline)), 50_000)

        def apply(outlines: list[str]) -> list[pa.Array]:
            columns = zip(*[known[o] if len(o) < 64 else known.compute(o) for o in outlines], strict=True)
            return [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)]

        return apply

    return add_columns(chats, "outline", fields, prepare).drop("outline")


def illegal_pairs(outline: str) -> int:
    """Neighbouring rows whose roles may not follow each other."""
    roles = outline.translate(str.maketrans("".join(OUTLINE[1:]), ROLES * 2))
    codes = np.frombuffer(roles.encode(), np.uint8).astype(np.int64)
    pairs = codes[:-1] * 256 + codes[1:]
    return int((~np.isin(pairs, [ord(a) * 256 + ord(b) for a, b in ALLOWED_PAIRS])).sum())


def apply_audits(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired rows of all chats: conv_id, place (from 0), turn, role, text, edit.

    `audits` is what `audit_conversations` gave for the same rows.  Inserted turns
    have an empty text and no turn number.  A chat streams through one task in
    order, its audit first, and only a batch of rows is in memory.  Partitions
    hold whole chats, and their rows in order.
    """
    own = prepared(rows).select("conv_id", "turn", "role", "text", F.lit(None).cast("string").alias("audit"))
    first = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    together = own.unionByName(first).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", F.col("audit").isNull(), *in_order())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last = "", 0, 0, ""
        names = [part.split()[0] for part in ROW.split(", ")]
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                out: list[tuple] = []
                for conv_id, turn, role, text, new in zip(*(c.to_pylist() for c in whole.slice(start, ROWS_AT_ONCE).columns), strict=True):
                    if new is not None:
                        audit, at, place, last = new, 0, 0, ""
                    else:
                        edit = audit[at]
                        at += 1
                        if edit != "D":
                            role = needed(last) if edit == "R" else role
                            out.append((conv_id, place, turn, role, text, edit))
                            last, place = role[:1], place + 1
                    while audit[at : at + 1] == "I":
                        out.append((conv_id, place, None, needed(last), "", "I"))
                        last, place, at = needed(last)[0], place + 1, at + 1
                if out:
                    types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    return ordered.mapInArrow(run, ROW)


def needed(last: str) -> str:
    """The role that may follow a turn whose role begins with `last`."""
    return "assistant" if last == "u" else "user"
