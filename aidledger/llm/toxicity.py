"""Toxicity scores for texts whose insults may be disguised.

A disguised word is read as the output of a noisy channel: each written
character may stand for itself, for the letter it imitates (`1d10t`), for
nothing where it only separates letters (`i.d.i.o.t`, `i d i o t`), or for
nothing where it repeats a letter (`idiooot`, `iddiot`).  Those choices form a lattice
over the word, and a Viterbi search picks the likeliest original under a
character trigram model counted over the whole corpus.  The restored words are
then scored by a logistic model over words and word beginnings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from aidledger.llm.common import Memo, add_columns, labelled_sample

# What a written character may imitate.
IMITATES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
SEPARATORS = " .-_*'~,/\\"
# Log-probabilities of the channel's choices.
IMITATED, SEPARATED, STRETCHED, DOUBLED = math.log(0.2), math.log(0.6), math.log(0.05), math.log(0.01)

# Symbols of the character model: 0 is anything between words.
LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
SYMBOL = {c: i + 1 for i, c in enumerate(LETTERS)}
OTHER_LETTER = len(LETTERS) + 1
SYMBOLS = len(LETTERS) + 2
LOOKUP = np.array([SYMBOL.get(chr(c), OTHER_LETTER if chr(c).isalpha() else 0) for c in range(0x3000)], dtype=np.int32)
CHUNK = 1 << 20

PLAIN = re.compile(r"(?!.*(\w)\1)[^\W\d_]+")
# Three or more single characters with white space between them, punctuation around them or not.
SPACED = re.compile(r"(?<!\S)[^\w\s]?(?:\S\s+){2,}\S[^\w\s]*(?!\S)")
WORD = re.compile(r"[^\W_]+")
PUNCTUATION = re.compile(r"[^\w$@]*+")
# More than eight of one character read like eight.
LONG_RUN = re.compile(r"(.)\1{8,}", re.DOTALL)
BEGINNINGS = (4, 5, 6)


def count_trigrams(texts: list[str]) -> np.ndarray:
    """How often each triple of character symbols occurs in the texts."""
    counts = np.zeros(SYMBOLS**3, dtype=np.int64)
    joined = "  ".join(texts).lower()
    for start in range(0, len(joined), CHUNK):
        points = np.frombuffer(joined[start : start + CHUNK + 2].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.where(points < len(LOOKUP), LOOKUP[np.minimum(points, len(LOOKUP) - 1)], OTHER_LETTER)
        counts += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=len(counts))
    return counts


def character_model(documents: DataFrame) -> np.ndarray:
    """Log-probability of each symbol after two others, counted over every text.

    Each task sends its counts once; the table has a fixed number of cells
    (symbols cubed), however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            total += count_trigrams([t for t in batch["text"] if t])
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    rows = documents.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(SYMBOLS**3)
    for cell, n in rows.collect():
        counts[cell] = n
    return smoothed(counts)


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Trigram counts mixed with the bigram and single-symbol rates below them."""
    three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    two = three.sum(0)
    one = (two.sum(0) + 1) / (two.sum() + SYMBOLS)
    after_one = (two + 5 * one) / (two.sum(1, keepdims=True) + 5)
    return np.log((three + 5 * after_one) / (three.sum(2, keepdims=True) + 5)).astype(np.float32)


def readings(written: str, i: int) -> list[tuple[str, float]]:
    """What the character at `i` may stand for, with log-probabilities; '' is nothing."""
    char = written[i]
    out = [(char, 0.0)] + [(c, IMITATED) for c in IMITATES.get(char, "")]
    if char in SEPARATORS:
        out.append(("", SEPARATED))
    elif i and char == written[i - 1]:
        if written[i - 2 : i - 1] == char or written[i + 1 : i + 2] == char:
            out.append(("", STRETCHED))
        elif char.isalpha():
            out.append(("", DOUBLED))
    return out


def restore(written: str, model: np.ndarray) -> str:
    """The likeliest original of a lower-case piece of text (ties: the reading listed first)."""
    best = {(0, 0): (0.0, None)}
    for i in range(len(written)):
        step: dict = {}
        for char, channel in readings(written, i):
            code = SYMBOL.get(char, OTHER_LETTER if char.isalpha() else 0)
            for (a, b), (score, path) in best.items():
                if char:
                    state, value = (b, code), score + channel + model.item(a, b, code)
                else:
                    state, value = (a, b), score + channel
                if state not in step or value > step[state][0]:
                    step[state] = (value, (path, char) if char else path)
        best = step
    _, path = max(((s + model.item(a, b, 0), p) for (a, b), (s, p) in best.items()), key=lambda x: x[0])
    chars = []
    while path:
        path, char = path
        chars.append(char)
    return "".join(reversed(chars))


def edge_readings(char: str, next_out: str) -> str:
    """Letters that a character beside a word may stand for; none in a run of the same character, which is punctuation."""
    return "" if char == next_out else IMITATES.get(char, "")


def without_edges(token: str) -> str:
    """A token without the punctuation around it; `$` and `@` stay, as they imitate letters, unless three or more end it."""
    rest = token[PUNCTUATION.match(token).end() :]
    end = PUNCTUATION.match(rest[::-1]).end()
    if end or not rest or rest[-1] not in "$@":
        return rest[: len(rest) - end]
    short = rest.rstrip(rest[-1])
    return short if len(rest) - len(short) > 2 else rest


def restored_words(written: str, model: np.ndarray) -> tuple[str, ...]:
    """The words behind one lower-case token.

    Punctuation around a word can be a letter too (`!diot`, `shi+`), which the
    search cannot tell from a bracket or an exclamation mark, so the words of
    both readings are given.  A token of letters none of which is repeated has a
    single path through its lattice, so it restores to itself without a search.
    """
    written = LONG_RUN.sub(lambda run: run[1] * 8, written)
    core = without_edges(written)
    if not core:
        return ()
    start = written.index(core)
    end = start + len(core)
    before = edge_readings(written[max(0, start - 1) : start], written[max(0, start - 2) : max(0, start - 1)])
    after = edge_readings(written[end : end + 1], written[end + 1 : end + 2])
    found = {}
    for text in (a + core + b for a in ("", *before) for b in ("", *after)):
        found.update(dict.fromkeys((text,) if PLAIN.fullmatch(text) else WORD.findall(restore(text, model))))
    return tuple(found)


class CutWords:
    """Finds given words that white space cuts into pieces (`stu pid`), however many and long."""

    def __init__(self, words: Iterable[str] = ()):
        self.words = {w for w in words if len(w) > 2 and not w.endswith("-")}
        self.beginnings = {w[:n] for w in self.words for n in range(1, len(w))}
        self.letters = Memo(self.read)

    @staticmethod
    def read(token: str) -> str:
        """The letters of a token, each imitation taken for the first letter it may stand for."""
        if token.isalpha():
            return token
        core = without_edges(token)
        return core if core.isalpha() else "".join(IMITATES.get(c, c)[0] for c in core if c.isalnum() or c in IMITATES)

    def runs(self, tokens: list[str]) -> Iterator[str]:
        """Neighbouring tokens that make up one of the words, with single spaces between them."""
        if not self.words:
            return
        pieces = list(map(self.letters.__getitem__, tokens))
        for start in [i for i, piece in enumerate(pieces) if piece in self.beginnings]:
            joined, end = pieces[start], start + 1
            while joined in self.beginnings and end < len(pieces):
                joined += pieces[end]
                end += 1
                if joined in self.words:
                    yield " ".join(tokens[start:end])


def spaced_runs(lower: str, tokens: list[str], cut: CutWords) -> set[str]:
    """Pieces of a text in which white space may stand inside words, with single spaces."""
    return {" ".join(run.split()) for run in SPACED.findall(lower)}.union(cut.runs(tokens))


def text_words(text: str, words: Memo, spaced: Memo, cut: CutWords) -> set[str]:
    """Distinct restored words of a text, those written apart included."""
    lower = text.lower()
    tokens = lower.split()
    found = {w for token in set(tokens) for w in words[token]}
    for run in spaced_runs(lower, tokens, cut):
        found.update(spaced[run])
    return found


def stems(word: str) -> list[str]:
    """A word and its beginnings, which stand for its inflected forms."""
    return [word] + [word[:n] + "-" for n in BEGINNINGS if len(word) >= n]


def fit_logistic(rows: list[list[int]], labels: np.ndarray, features: int, steps: int = 600, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic model over features that are present or absent; the last is the constant."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([f for r in rows for f in r], dtype=np.int64)
    weights, mean, square = (np.zeros(features + 1) for _ in range(3))
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[column], minlength=len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / max(1, len(rows))
        slope = np.append(np.bincount(column, error[row], minlength=features), error.sum())
        slope[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_words(sample: DataFrame, model: np.ndarray, max_features: int, min_documents: int) -> tuple[dict[str, float], float]:
    """Weights of the words and beginnings that mark toxic texts, and the constant."""

    def memos():
        return Memo(lambda w: restored_words(w, model)), Memo(lambda r: WORD.findall(restore(r, model)), 10_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, spaced = memos()
        cut = CutWords()
        by_label = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                by_label[label].update({s for w in text_words(text, words, spaced, cut) for s in stems(w)})
        names = list(by_label[0] | by_label[1])
        if names:
            yield pd.DataFrame({"stem": names, "clean": [by_label[0][s] for s in names], "toxic": [by_label[1][s] for s in names]})

    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic_rate, clean_rate = (F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1), (F.col("clean") + 0.5) / (sizes.get(0, 0) + 1)
    chosen = (
        sample.mapInPandas(count, "stem string, clean long, toxic long")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= min_documents) & (toxic_rate > 4 * clean_rate))
        .orderBy((toxic_rate * F.log(toxic_rate / clean_rate)).desc(), "stem")
        .limit(max_features)
    )
    index = {row["stem"]: i for i, row in enumerate(chosen.collect())}

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, spaced = memos()
        cut = CutWords(index)
        for batch in batches:
            found = [sorted({index[s] for w in text_words(t, words, spaced, cut) for s in stems(w) if s in index}) for t in batch["text"]]
            yield pd.DataFrame({"features": found, "label": batch["label"]})

    rows = sample.mapInPandas(present, "features array<int>, label int").collect()
    weights = fit_logistic([r["features"] for r in rows], np.array([r["label"] for r in rows], dtype=float), len(index))
    return {s: float(weights[i]) for s, i in index.items()}, float(weights[-1])


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    per_class: int = 6000,
    max_features: int = 20_000,
    min_documents: int = 3,
) -> DataFrame:
    """Add `score` (0 to 1, higher: likelier toxic) and `predicted` (1 from 0.5 up) to documents.

    The character model counts every text.  The word weights are learnt from at
    most `per_class` labelled documents of each label, outside the held-out
    fold.  Null texts score as empty ones, which get the constant's score.  With
    no toxic label to learn from every text scores near 0.  Other columns pass
    through; columns called `score` or `predicted` are replaced.
    """
    model = character_model(documents)
    sample = labelled_sample(documents, labels, "toxic", per_class, "toxicity-sample")
    weights, constant = fit_words(sample, model, max_features, min_documents)
    shared = documents.sparkSession.sparkContext.broadcast((model, weights, constant))

    def prepare():
        model, weights, constant = shared.value

        def hits(words) -> tuple[str, ...]:
            return tuple(s for w in words for s in stems(w) if s in weights)

        by_token = Memo(lambda token: hits(restored_words(token, model)))
        by_run = Memo(lambda run: hits(WORD.findall(restore(run, model))), 10_000)
        cut = CutWords(s for s, weight in weights.items() if weight > 0)

        def score(texts: list) -> list[pa.Array]:
            scores = []
            for text in texts:
                lower = (text or "").lower()
                tokens = lower.split()
                found = {s for some in map(by_token.__getitem__, set(tokens)) if some for s in some}
                found.update(s for run in spaced_runs(lower, tokens, cut) for s in by_run[run])
                margin = constant + sum(weights[s] for s in sorted(found))
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, margin)))))
            return [pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())]

        return score

    return add_columns(documents, "text", [StructField("score", DoubleType()), StructField("predicted", IntegerType())], prepare)
