"""Document fingerprints that tell which parts differ between two versions.

A text is cut into parts: its lines, and these after every word that a hash
marks (or after many words without one), so an edit changes only the parts that
it touches.  Each part adds its
digest to three cells of a small table, an invertible Bloom lookup table.  The
tables of two versions are subtracted cell by cell: what both have cancels out,
and cells left with a single digest give it away.  Taking that digest out of its
other cells frees further ones, until all differing digests are known.  Where
that gets stuck, the tables were too small, and both are made again larger.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from aidledger.llm.common import ROWS_AT_ONCE, without

# One word in so many ends a part.
WORDS_PER_PART = 6
LONGEST_PART = 24
# Cells of a fingerprint, a multiple of three, and how much a larger one grows.
CELLS = 48
GROWTH = 4
CELLS_AT_ONCE = 1 << 18
# Low bits of a digest, which follow from the others and so tell a single digest from a sum.
CHECK_BITS = 24
CHECK = np.uint64((1 << CHECK_BITS) - 1)


def mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    with np.errstate(over="ignore"):
        x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def digest_of(value: np.ndarray) -> np.ndarray:
    """Numbers whose low bits are a check of the high ones."""
    high = value & ~CHECK
    return high | (mixed(high, 9) & CHECK)


def cut_into_parts(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
    """The parts of all texts one after another, and the number of the text of each.

    Whether a word ends a part depends on its last three bytes.
    """
    data = b"\n".join([(t or "").encode("utf-8", "replace") for t in texts]) + b"\n"
    letters = np.frombuffer(b"\n\n" + data, np.uint8)
    space = (letters == 32) | ((letters >= 9) & (letters <= 13))
    change = np.flatnonzero(space[1:] != space[:-1]) - 1
    # Words begin and end in turn; the text number grows by one at every joint.
    starts, ends = change[::2], change[1::2]
    joints = np.cumsum([len((t or "").encode("utf-8", "replace")) + 1 for t in texts])
    last = (letters[ends + 1].astype(np.uint32) << 16) | (letters[ends].astype(np.uint32) << 8) | letters[ends - 1]
    marked = ((last * np.uint32(0x9E3779B1)) >> np.uint32(12)) % WORDS_PER_PART == 0
    lines = np.flatnonzero(letters[2:] == 10)
    marked |= np.searchsorted(lines, ends) != np.r_[np.searchsorted(lines, starts[1:]), len(lines)]
    number = np.arange(len(ends))
    before = np.maximum.accumulate(np.r_[-1, np.where(marked, number, -1)])[:-1]
    closes = np.flatnonzero(marked | ((number - before) % LONGEST_PART == 0))
    first = starts[np.r_[0, closes[:-1] + 1][: len(closes)]]
    return [data[x:y] for x, y in zip(first.tolist(), ends[closes].tolist(), strict=True)], np.searchsorted(joints, first, side="right")


def digests(found: list[bytes], text: np.ndarray) -> np.ndarray:
    """A digest of each part; a part that its text has several times gets another one each time."""
    values = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    order = np.lexsort((values, text))
    number = np.arange(len(order))
    new = np.r_[True, (values[order][1:] != values[order][:-1]) | (text[order][1:] != text[order][:-1])][: len(order)]
    times = np.zeros(len(order), np.uint64)
    times[order] = number - np.maximum.accumulate(np.where(new, number, 0))
    with np.errstate(over="ignore"):
        return digest_of(mixed(values + times * np.uint64(0x9E3779B97F4A7C15), 5))


def places(values: np.ndarray, cells: int) -> np.ndarray:
    """Three cells for each digest, one in each third of the table."""
    third = cells // 3
    return np.stack([(mixed(values, seed) % np.uint64(third)).astype(np.int64) + seed * third for seed in range(3)])


def tables(values: np.ndarray, row: np.ndarray, rows: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Count and sum of digests in every cell, one table per text; `row` is the text of each digest."""
    at = places(values, cells) + row * cells
    counts = np.bincount(at.ravel(), minlength=rows * cells)
    sums = np.zeros(rows * cells, np.uint64)
    np.add.at(sums, at.ravel(), np.tile(values, 3))
    return counts.reshape(rows, cells), sums.reshape(rows, cells)


def peel(counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Take subtracted tables apart: row, side (1: only in the first, -1: only in the second) and
    digest of all differences found, and whether each table came out empty.

    Thirds are looked through in turn, as a digest has only one cell in each.
    """
    rows, cells = counts.shape
    third = cells // 3
    counts, sums = counts.ravel(), sums.ravel()
    grid = np.arange(rows)[:, None] * cells + np.arange(third)
    # Cells to look at in each third: all at first, then those that changed.
    waiting = [[(grid + turn * third).ravel()] for turn in range(3)]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    turn = 0
    while any(waiting):
        look = np.concatenate([*waiting[turn], np.zeros(0, np.int64)])
        waiting[turn] = []
        look = np.unique(look[np.abs(counts[look]) == 1])
        side = counts[look]
        with np.errstate(over="ignore"):
            value = np.where(side == 1, sums[look], np.uint64(0) - sums[look])
        alone = digest_of(value) == value
        look, side, value = look[alone], side[alone], value[alone]
        alone = places(value, cells)[turn] == look % cells
        row, side, value = look[alone] // cells, side[alone], value[alone]
        turn = (turn + 1) % 3
        if len(row):
            found.append((row, side, value))
            with np.errstate(over="ignore"):
                signed = np.where(side == 1, value, np.uint64(0) - value)
                for cell, changed in zip(places(value, cells) + row * cells, waiting, strict=True):
                    np.subtract.at(counts, cell, side)
                    np.subtract.at(sums, cell, signed)
                    changed.append(cell)
    empty = ~(counts.reshape(rows, cells).any(axis=1) | sums.reshape(rows, cells).any(axis=1))
    return *(np.concatenate(x) for x in zip(*found, strict=True)), empty


class Sketched:
    """The digests of a column of texts, from which tables of any size are made."""

    def __init__(self, texts: list[str | None]):
        found, text = cut_into_parts(texts)
        self.values = digests(found, text)
        self.sizes = np.bincount(text, minlength=len(texts))
        self.starts = np.r_[0, np.cumsum(self.sizes)]

    def tables(self, rows: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[rows]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return tables(self.values[np.repeat(self.starts[rows], sizes) + within], np.repeat(np.arange(len(rows)), sizes), len(rows), cells)

    def fingerprints(self, cells: int) -> list[str]:
        """The tables as text: a byte for the count and eight for the sum of every cell."""
        counts, sums = self.tables(np.arange(len(self.sizes)), cells)
        data = np.concatenate([counts.astype(np.uint8), sums.astype("<u8").view(np.uint8)], axis=1)
        return [base64.b64encode(row.tobytes()).decode() for row in data]


def differences(first: Sketched, second: Sketched, cells: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Digests that only the first, and only the second text of each row has."""
    only = [[np.zeros(0, np.uint64)] * len(first.sizes) for _ in range(2)]
    rows = np.arange(len(first.sizes))
    while len(rows):
        # Tables of few rows at a time, as they grow where texts have much that differs.
        stuck = []
        at_once = max(1, CELLS_AT_ONCE // cells)
        for at in range(0, len(rows), at_once):
            some = rows[at : at + at_once]
            (counts, sums), (less, minus) = first.tables(some, cells), second.tables(some, cells)
            with np.errstate(over="ignore"):
                row, side, value, empty = peel(counts - less, sums - minus)
            for half, sign in enumerate((1, -1)):
                mine = (side == sign) & empty[row]
                order = np.lexsort((value[mine], row[mine]))
                cuts = np.searchsorted(row[mine][order], np.arange(len(some) + 1))
                ordered = value[mine][order]
                for i in np.flatnonzero(np.diff(cuts)):
                    only[half][some[i]] = ordered[cuts[i] : cuts[i + 1]]
            stuck.append(some[~empty])
        rows = np.concatenate(stuck)
        cells *= GROWTH
    return only[0], only[1]


def compare_versions(rows: DataFrame, column: str, others: list[str], cells: int = CELLS) -> DataFrame:
    """Fingerprint the text in `column` and compare it with those in the columns `others`.

    In place of the texts the result has `fingerprint`, and for each other column c: `c_fingerprint`, `c_removed`
    and `c_added` (digests of the parts that only one of both has) and
    `c_likeness`, the share of parts in common among all of both, from 0 to 1.
    Null texts count as empty; two texts without words are alike (1).
    Fingerprints have a fixed size, so versions stored apart can be compared as well.
    """
    names = [column, *others]
    fields = [StructField("fingerprint", StringType())]
    for c in others:
        fields += [StructField(f"{c}_fingerprint", StringType())]
        fields += [StructField(f"{c}_{side}", ArrayType(LongType())) for side in ("removed", "added")]
        fields += [StructField(f"{c}_likeness", DoubleType())]
    kept = without(rows.drop(*names), [f.name for f in fields])
    schema = StructType(kept.schema.fields + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                own, *versions = [Sketched(c.to_pylist()) for c in batch.columns[: len(names)]]
                out = [pa.array(own.fingerprints(cells), pa.string())]
                for other in versions:
                    removed, added = differences(own, other, cells)
                    apart = np.array([len(a) + len(b) for a, b in zip(removed, added, strict=True)], np.int64)
                    total = own.sizes + other.sizes + apart
                    out.append(pa.array(other.fingerprints(cells), pa.string()))
                    out += [pa.array([x.view(np.int64) for x in side], pa.list_(pa.int64())) for side in (removed, added)]
                    out.append(pa.array(np.where(total > 0, 1 - 2 * apart / np.maximum(total, 1), 1.0)))
                yield pa.RecordBatch.from_arrays([*batch.columns[len(names) :], *out], names=schema.fieldNames())

    return rows.select(*names, *kept.columns).mapInArrow(run, schema)
