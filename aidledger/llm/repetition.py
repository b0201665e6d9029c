"""Stretches of text that repeat with a fixed period, such as looping model output.

Words become numbers, and the texts of a batch stand in one row of them.  A run
of period q and at least three more repetitions has equal words q apart at some
point of a grid of step 3q, so only such pairs of places are looked at: over all
periods that is a harmonic sum, n log n pairs for n words.

How far two places agree (their longest common extension, LCE) is answered
without sorting all suffixes.  A difference cover is a small set of residues such
that any two places reach residues of the set after equally many steps.  Only the
suffixes at those residues are sorted; a query compares the few words up to there
and looks the rest up as a minimum over neighbours in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from aidledger.llm.common import add_columns

# A difference cover of the residues modulo 31.
PERIOD = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
# Words that are searched together, and pairs of places looked at together.
WORDS_AT_ONCE = 1 << 18
PAIRS_AT_ONCE = 1 << 20
# A run repeats its first period at least this often.
LEAST_EXPONENT = 4

RUNS = ArrayType(StructType([StructField(n, LongType()) for n in ("start", "length", "period")]))


def steps_to_cover() -> np.ndarray:
    """For two residues, the fewest steps after which both lie in the cover."""
    inside = np.isin(np.arange(PERIOD), COVER)
    a, b, step = np.ogrid[:PERIOD, :PERIOD, :PERIOD]
    return (inside[(a + step) % PERIOD] & inside[(b + step) % PERIOD]).argmax(axis=2)


STEPS = steps_to_cover()


class CommonExtension:
    """Answers how many words from two places on agree.

    `words` must hold a number that occurs once after every text, so that no
    agreement reaches beyond a text.
    """

    def __init__(self, words: np.ndarray):
        blocks = len(words) // PERIOD + 1
        fill = int(words.max(initial=0)) + 1 + np.arange((blocks + 1) * PERIOD - len(words))
        self.words = np.concatenate([words, fill]).astype(">u4")
        samples = (np.arange(blocks)[:, None] * PERIOD + COVER).ravel()
        # Sort by the next words, then by twice, four times ... as many.
        windows = np.lib.stride_tricks.sliding_window_view(self.words, PERIOD)[samples]
        keys = np.ascontiguousarray(windows).view(f"V{4 * PERIOD}").ravel()
        ranks = [np.unique(keys, return_inverse=True)[1]]
        while len(samples) and ranks[-1].max() + 1 < len(samples):
            ahead = len(COVER) << (len(ranks) - 1)
            later = np.r_[ranks[-1][ahead:] + 1, np.zeros(min(ahead, len(samples)), np.int64)][: len(samples)]
            ranks.append(np.unique(ranks[-1] * (len(samples) + 1) + later, return_inverse=True)[1])
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        self.least = [self._neighbours(samples, order, ranks)]
        while 2 << (len(self.least) - 1) <= len(samples):
            half = 1 << (len(self.least) - 1)
            last = self.least[-1]
            self.least.append(np.r_[np.minimum(last[:-half], last[half:]), last[-half:]])
        self.least = np.stack(self.least)

    def _neighbours(self, samples: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Agreement of each sorted suffix with the one before it (the first has none)."""
        a, b = order[:-1].copy(), order[1:].copy()
        agree = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            inside = np.maximum(a, b) < len(samples)
            same = inside & (ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)])
            ahead = len(COVER) << level
            a, b, agree = a + ahead * same, b + ahead * same, agree + (PERIOD << level) * same
        left, right = samples[order[:-1]] + agree, samples[order[1:]] + agree
        return np.r_[0, agree + self.compare(left, right, np.full(len(left), PERIOD))]

    def compare(self, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Number of equal words from two places on, up to `most` of them, word by word."""
        agree = np.zeros(len(left), np.int64)
        going = np.arange(len(left))
        step = 0
        while len(going := going[most[going] > step]):
            i, j = left[going] + step, right[going] + step
            inside = np.maximum(i, j) < len(self.words)
            going = going[inside][self.words[i[inside]] == self.words[j[inside]]]
            step += 1
            agree[going] = step
        return agree

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        steps = STEPS[left % PERIOD, right % PERIOD]
        agree = self.compare(left, right, steps)
        far = np.flatnonzero(agree == steps)
        if len(far):
            a, b = (self._sample(x[far] + steps[far]) for x in (left, right))
            low, high = np.minimum(a, b) + 1, np.maximum(a, b)
            level = np.frexp(high - low + 1)[1] - 1
            agree[far] += np.minimum(self.least[level, low], self.least[level, high - (1 << level) + 1])
        return agree

    def _sample(self, place: np.ndarray) -> np.ndarray:
        """Rank of the suffix that starts at a place of the cover."""
        return self.rank[place // PERIOD * len(COVER) + np.searchsorted(COVER, place % PERIOD)]


def grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period of every pair to look at, for texts of `sizes` words."""
    periods = sizes // LEAST_EXPONENT
    before = np.r_[0, np.cumsum(periods)]
    step = PAIRS_AT_ONCE // 4
    for start in range(0, int(before[-1]), step):
        number = np.arange(start, min(start + step, before[-1]))
        text = np.searchsorted(before, number, side="right") - 1
        period = number - before[text] + 1
        points = -(-(sizes[text] - period) // (3 * period))
        ends = np.cumsum(points)
        for low in range(0, int(ends[-1]), PAIRS_AT_ONCE):
            pair = np.arange(low, min(low + PAIRS_AT_ONCE, ends[-1]))
            of = np.searchsorted(ends, pair, side="right")
            yield text[of], (pair - ends[of] + points[of]) * 3 * period[of], period[of]


def distinct(rows: np.ndarray) -> np.ndarray:
    """Different columns in ascending order."""
    rows = rows[:, np.lexsort(rows[::-1])]
    return rows[:, np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)][: rows.shape[1]]]


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all runs, by text, start and period.

    `words` holds the numbered words of the texts one after another, each text
    followed by a number of its own.
    """
    starts = np.r_[0, np.cumsum(sizes + 1)[:-1]].astype(np.int64)
    # Most texts have no three equal pairs in a row on the grid, which every run has.
    hit = np.zeros(len(sizes), bool)
    for text, place, period in grid(sizes):
        at = starts[text] + place
        equal = words[at] == words[at + period]
        text, at, period = text[equal], at[equal], period[equal]
        near = [words[np.maximum(at + d, 0)] == words[np.maximum(at + d, 0) + np.where(at + d + period < len(words), period, 0)] for d in (-2, -1, 1, 2)]
        hit[text[(near[0] & near[1]) | (near[1] & near[2]) | (near[2] & near[3])]] = True
    chosen = np.flatnonzero(hit)
    if not len(chosen):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    words = words[np.repeat(hit, sizes + 1)]
    sizes = sizes[chosen]
    starts = np.r_[0, np.cumsum(sizes + 1)[:-1]].astype(np.int64)
    ahead, back = CommonExtension(words), CommonExtension(words[::-1])
    found = []
    for text, place, period in grid(sizes):
        at = starts[text] + place
        equal = words[at] == words[at + period]
        text, at, period = text[equal], at[equal], period[equal]
        mirror = len(words) - at
        start = at - back(mirror, mirror - period)
        length = at + period + ahead(at, at + period) - start
        long = length >= np.maximum(least, LEAST_EXPONENT * period)
        found.append(distinct(np.stack([text, start - starts[text], length, period])[:, long]))
    found = distinct(np.concatenate(found, axis=1))
    # A run is also met at multiples of its period; the smallest comes first.
    first = np.r_[True, (found[:3, 1:] != found[:3, :-1]).any(axis=0)][: found.shape[1]]
    text, start, length, period = found[:, first]
    order = np.lexsort((period, start, text))
    return chosen[text[order]], start[order], length[order], period[order]


def collapse(words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> str:
    """The words joined by spaces, each run cut down to its first period."""
    if len(start):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "replace")


def runs_of_texts(texts: list[str | None], least: int) -> list[pa.Array]:
    """Runs and collapsed text of each text."""
    runs, collapsed = [], []
    at = 0
    while at < len(texts):
        # White space is that of ASCII, as in bytes.split.
        group, total = [], 0
        while at < len(texts) and total < WORDS_AT_ONCE:
            group.append((texts[at] or "").encode("utf-8", "replace").split())
            total += len(group[-1])
            at += 1
        numbers: dict[bytes, int] = {}
        rows = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)) for words in group]
        ends = len(numbers) + np.arange(len(group))
        joined = np.concatenate([part for row, end in zip(rows, ends, strict=True) for part in (row, [end])]).astype(np.int64)
        text, *fields = find_runs(joined, np.array([len(w) for w in group]), least)
        cuts = np.searchsorted(text, np.arange(len(group) + 1))
        for words, low, high in zip(group, cuts[:-1], cuts[1:], strict=True):
            own = [f[low:high] for f in fields]
            runs.append([dict(zip(("start", "length", "period"), map(int, run), strict=True)) for run in zip(*own, strict=True)])
            collapsed.append(collapse(words, *own))
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    return [pa.array(runs, kind), pa.array(collapsed, pa.string())]


def add_runs(documents: DataFrame, column: str = "text", least: int = 6) -> DataFrame:
    """Add `runs` and `collapsed` to every text.

    A run is a stretch of at least `least` words, and of four times its smallest
    period, that cannot be made longer in either direction.  `runs` lists start
    (counted in words from 0), length and period by start, then period.
    `collapsed` has the words joined by one space, each run reduced to its first
    period.  Null and empty texts have no runs and collapse to an empty text.
    """
    fields = [StructField("runs", RUNS), StructField("collapsed", StringType())]
    return add_columns(documents, column, fields, lambda: lambda texts: runs_of_texts(texts, least))
