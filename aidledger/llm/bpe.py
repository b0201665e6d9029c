"""Byte-pair encoding as a deterministic automaton over tokens.

An arc of the automaton is labelled with a token, and a path spells a text in
exactly the tokens that the merge rules would give.  It is compiled by applying
one merge gadget after another.  Before any merge there is one state in which
every byte may follow every other.  The gadget for the rule `u v -> w`

* adds an arc `w` wherever an arc `u` can be followed by `v`, leading to where
  that `v` led, and
* gives `u` a target of its own, in which `v` is no longer possible.

All arcs with one label lead to one state, so a state is named by the token
last read.  States differ from those they were split from by a single missing
arc, so one entry per gadget describes the whole automaton; cells of the
transition table are derived from the entries when first needed and kept.

Encoding a word looks for its one accepted path; decoding emits arc labels.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from aidledger.llm.common import Memo, add_columns

END = "</w>"
NEVER = 1 << 60
# White space as Unicode defines it; str.split() also cuts at these controls.
WHITE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
CONTROLS = regex.compile(r"[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


BYTE_LETTERS = byte_letters()


class TokenAutomaton:
    """The compiled merges of a vocabulary whose words end in a marked token."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.labels = [""] * (max(vocabulary.values()) + 1)
        for label, token in vocabulary.items():
            self.labels[token] = label
        # Tokens by the letters that they spell: within a word, and at its end.
        self.inner = {c: vocabulary[c] for c in BYTE_LETTERS if c in vocabulary}
        self.final = {c: vocabulary[c + END] for c in BYTE_LETTERS if c + END in vocabulary}
        spelt = {t: (c, False) for c, t in self.inner.items()} | {t: (c, True) for c, t in self.final.items()}
        # One entry per gadget: (u, v) -> its number; and per new token its number and parts.
        self.gadgets: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        self.table: dict[tuple[int, int], bool] = {}
        for number, (first, second) in enumerate(merges):
            u, v, w = vocabulary[first], vocabulary[second], vocabulary[first + second]
            if u not in spelt or v not in spelt or not self.follows(u, v):
                continue
            self.gadgets[u, v] = number
            self.made[w] = (number, u, v)
            spelt[w] = (spelt[u][0] + spelt[v][0], spelt[v][1])
            (self.final if spelt[w][1] else self.inner)[spelt[w][0]] = w
        self.longest = max(map(len, [*self.inner, *self.final]), default=1)

    def follows(self, token: int, arc: int) -> bool:
        """Whether the state entered by `token` has an arc labelled `arc`, by the gadgets so far.

        The state took over the missing arcs of the one it was split from (that
        of the token's second part) as they were then; an arc was added where
        its first part was possible then.
        """
        split = NEVER
        while True:
            label, added = arc, NEVER
            while True:
                removed = self.gadgets.get((token, label), NEVER)
                if removed < split and removed <= added and removed != NEVER:
                    return False
                if label not in self.made:
                    break
                added, label, _ = self.made[label]
            if token not in self.made:
                return True
            split, _, token = self.made[token]

    def step(self, token: int, arc: int) -> bool:
        """Cell of the transition table."""
        cell = token, arc
        known = self.table.get(cell)
        if known is None:
            if len(self.table) >= 1_000_000:
                self.table.clear()
            known = self.table[cell] = self.follows(token, arc)
        return known

    def encode(self, word: str) -> list[int]:
        """The accepted path that spells a word given in byte letters.

        A prefix has one accepted path at most, so a position from which the
        search had to turn back is never entered again.
        """
        size, longest, table = len(word), self.longest, self.table
        inner, final = self.inner.get, self.final.get
        path: list[int] = []
        ends = [0]
        dead: set[int] = set()
        start, last, reach = 0, -1, size
        while start < size:
            end = min(start + longest, reach)
            while end > start:
                token = inner(word[start:end]) if end < size else final(word[start:])
                if token is not None and end not in dead:
                    cell = last, token
                    if last < 0 or (table[cell] if cell in table else self.step(last, token)):
                        break
                end -= 1
            if end > start:
                path.append(token)
                ends.append(end)
                start, last, reach = end, token, size
            elif path:
                dead.add(start)
                path.pop()
                reach = ends.pop() - 1
                start, last = ends[-1], path[-1] if path else -1
            else:
                return []
        return path


class WordTokenizer:
    """Normalising, splitting, encoding and decoding as a tokenizer file describes.

    For files with lower-casing, a pattern that cuts words and a marked word end.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges)
        self.words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.labels = dict(enumerate(self.automaton.labels)) | {i: s for s, i in self.special.items()}
        self.pieces = Memo(self.encode_piece, 200_000)
        self.by_word = Memo(self.encode_word, 200_000)

    def encode_piece(self, piece: str) -> bytes:
        """Ids (as 32-bit integers) of a text without white space."""
        # Letters are lower-cased one by one: no special form of sigma at a word's end.
        lower = piece.lower() if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return b"".join([self.by_word[w] for w in self.words.findall(lower)])

    def encode_word(self, word: str) -> bytes:
        letters = "".join([BYTE_LETTERS[b] for b in word.encode("utf-8", "replace")])
        return array("i", self.automaton.encode(letters)).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if self.cut_special and any(s in text for s in self.special):
            parts = [
                np.array([self.special[p]], np.int32) if p in self.special else self.encode_plain(p)
                for p in self.cut_special.split(text)
            ]
            return np.concatenate(parts)
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> np.ndarray:
        pieces = WHITE.split(text) if CONTROLS.search(text) else text.split()
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Labels of the path, one space between them."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def compiled(definition: str) -> WordTokenizer:
    """One automaton per worker process and vocabulary."""
    return WordTokenizer(definition)


def encode_and_decode(documents: DataFrame, definition: str) -> DataFrame:
    """Add `ids` (array of token ids) and `decoded` (the text that these ids spell).

    `definition` is the content of a tokenizer file.  Null and empty texts have
    no ids and decode to an empty text.  Strings of special tokens in a text
    become their ids.  Columns called `ids` or `decoded` are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def prepare():
        tokenizer = compiled(shared.value)

        def apply(texts: list) -> list[pa.Array]:
            ids = [tokenizer.encode(t) for t in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.int32), *ids])
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(map(tokenizer.decode, ids), pa.string())]

        return apply

    return add_columns(documents, "text", [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())], prepare)
