"""Quality scores from a small convolutional network over bytes, in numpy.

A text is cut into overlapping chunks of 16 bytes, one every 8 bytes, from its
first byte to its last.  Every learned filter looks at every chunk: at the
bytes through a learned embedding, and at how many of them equal the byte 1 to
24 places earlier, which shows words that repeat.  The strongest response of
each filter over the whole text is kept, and a logistic unit combines these
into one probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from aidledger.llm.common import add_columns, labelled_sample

BLOCK = 8
LAGS = 24
EMBEDDING = 6
FILTERS = 32
INPUTS = BLOCK * EMBEDDING + LAGS
# Bytes that go through the filters together; longer texts take several turns.
TURN = 1 << 19
# A long text is learnt from by this many passages of so many characters.
PASSAGES, PASSAGE = 8, 1024


def blocks(data: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte blocks and, for each, the share of bytes equal to the one `lag` places earlier.

    `data` has a length divisible by the block; `before` holds the LAGS bytes ahead of it.
    """
    whole = np.concatenate([before, data])
    same = np.empty((len(data) // BLOCK, LAGS), dtype=np.float32)
    for lag in range(1, LAGS + 1):
        equal = (data == whole[LAGS - lag : len(whole) - lag]) & (data != 0)
        same[:, lag - 1] = np.bitwise_count(equal.view(np.uint64))
    return data.reshape(-1, BLOCK), same / BLOCK


def padded(text: str | None) -> np.ndarray:
    """UTF-8 bytes with zeros up to a whole block, and one block of zeros after that."""
    raw = (text or "").encode("utf-8", "replace")
    data = np.zeros((len(raw) // BLOCK + 2) * BLOCK, dtype=np.uint8)
    data[: len(raw)] = np.frombuffer(raw, dtype=np.uint8)
    return data


class ByteNetwork:
    """Embedding, filters over two neighbouring blocks, maximum over the text, logistic unit."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.parts = {
            "embedding": rng.normal(0, 0.5, (256, EMBEDDING)),
            "filters": rng.normal(0, 0.1, (2 * INPUTS, FILTERS)),
            "shift": np.zeros(FILTERS),
            "weights": rng.normal(0, 0.3, FILTERS),
            "constant": np.zeros(1),
        }
        self.parts = {k: v.astype(np.float32) for k, v in self.parts.items()}

    def inputs(self, data: np.ndarray, same: np.ndarray) -> np.ndarray:
        return np.concatenate([self.parts["embedding"][data].reshape(len(data), -1), same], axis=1)

    def responses(self, inputs: np.ndarray) -> np.ndarray:
        """Response of every filter to every chunk (a block and the next one)."""
        filters = self.parts["filters"]
        return (inputs @ filters[:INPUTS])[:-1] + (inputs @ filters[INPUTS:])[1:]

    def pooled(self, texts: list) -> np.ndarray:
        """Strongest response of each filter over each whole text."""
        out = np.full((len(texts), FILTERS), -np.inf, dtype=np.float32)
        group: list[tuple[int, np.ndarray]] = []
        size = 0
        gap = np.zeros(LAGS - BLOCK, np.uint8)

        def flush() -> None:
            if group:
                # Zeros apart, so that no text is compared with the end of the one before it.
                data = np.concatenate([part for _, d in group for part in (d, gap)])
                response = self.responses(self.inputs(*blocks(data, np.zeros(LAGS, np.uint8))))
                own = np.array([len(d) // BLOCK for _, d in group])
                starts = np.cumsum(own + len(gap) // BLOCK) - own - len(gap) // BLOCK
                # Chunks that reach into the gap are left out.
                bounds = np.stack([starts, starts + own - 1], axis=1).ravel()
                best = np.maximum.reduceat(response, bounds, axis=0)[::2]
                out[[i for i, _ in group]] = best
                group.clear()

        for i, text in enumerate(texts):
            data = padded(text)
            if len(data) > TURN:
                before = np.zeros(LAGS, np.uint8)
                for start in range(0, len(data) - BLOCK, TURN):
                    part = data[start : start + TURN + BLOCK]
                    response = self.responses(self.inputs(*blocks(part, before)))
                    out[i] = np.maximum(out[i], response.max(axis=0))
                    before = data[start + TURN - LAGS : start + TURN]
                continue
            if size + len(data) > TURN:
                flush()
                size = 0
            group.append((i, data))
            size += len(data)
        flush()
        return out

    def probabilities(self, texts: list) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        hidden = np.maximum(self.pooled(texts) + self.parts["shift"], 0)
        margin = hidden @ self.parts["weights"] + self.parts["constant"]
        return 1 / (1 + np.exp(-np.clip(margin.astype(np.float64), -30, 30)))

    def slopes(self, batch: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log-loss; only the winning chunk of a filter takes part."""
        parts, (data, same) = self.parts, (np.concatenate(x) for x in zip(*batch, strict=True))
        inputs = self.inputs(data, same)
        response = self.responses(inputs)
        ends = np.cumsum([len(d) for d, _ in batch])
        chunk = np.stack([s + response[s : e - 1].argmax(axis=0) for s, e in zip(np.r_[0, ends[:-1]], ends, strict=True)])
        hidden = np.maximum(np.take_along_axis(response, chunk, axis=0) + parts["shift"], 0)
        error = 1 / (1 + np.exp(-np.clip(hidden @ parts["weights"] + parts["constant"], -30, 30))) - labels
        error = (error / len(labels)).astype(np.float32)
        back = error[:, None] * parts["weights"] * (hidden > 0)
        seen = np.concatenate([inputs[chunk], inputs[chunk + 1]], axis=2)
        to_bytes = [(back[:, :, None] * f.T[None, :, : BLOCK * EMBEDDING]).reshape(-1, EMBEDDING) for f in np.split(parts["filters"], 2)]
        at = [data[chunk + k].ravel() for k in (0, 1)]
        embedding = np.stack([sum(np.bincount(a, b[:, e], minlength=256) for a, b in zip(at, to_bytes, strict=True)) for e in range(EMBEDDING)], axis=1)
        return {
            "embedding": embedding,
            "filters": np.einsum("df,dfi->if", back, seen),
            "shift": back.sum(axis=0),
            "weights": error @ hidden,
            "constant": error.sum(keepdims=True),
        }

    def fit(self, texts: list[str], labels: np.ndarray, passes: int, seed: int = 11, together: int = 64) -> ByteNetwork:
        """Adam over shuffled batches, each label weighing the same in total."""
        rng = np.random.default_rng(seed)
        prepared = [blocks(padded(t), np.zeros(LAGS, np.uint8)) for t in texts]
        mean, square = ({k: np.zeros_like(v) for k, v in self.parts.items()} for _ in range(2))
        step, steps = 0, max(1, passes * (-(-len(texts) // together)))
        for _ in range(passes):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), together):
                chosen = order[start : start + together]
                step += 1
                rate = 0.01 * (1 - step / (steps + 1))
                for k, slope in self.slopes([prepared[i] for i in chosen], labels[chosen]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.99 * square[k] + 0.01 * slope**2
                    update = rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.parts[k] -= update.astype(np.float32)
        return self


def passages(text: str) -> F.Column:
    """A text to learn from: whole, or if it is long, passages spread evenly over it."""
    size = F.char_length(text)
    spread = [F.substring(text, (1 + (size - PASSAGE) * i / (PASSAGES - 1)).cast("int"), F.lit(PASSAGE)) for i in range(PASSAGES)]
    return F.when(size > PASSAGE * PASSAGES, F.concat(*spread)).otherwise(F.col(text))


def score_quality(documents: DataFrame, labels: DataFrame, per_class: int = 2000, passes: int = 8, keep_from: float = 0.3) -> DataFrame:
    """Add `score` (0 to 1, higher: better text) and `predicted` (1 from `keep_from` up) to documents.

    The network is trained on at most `per_class` labelled documents of each
    label, outside the held-out fold, of long ones on evenly spread passages of
    `PASSAGES` times `PASSAGE` characters, and then reads every text whole.  Null
    texts score as empty ones.  With no labels at all every score is near one
    half.  Other columns pass through; columns called `score` or `predicted`
    are replaced.
    """
    sample = labelled_sample(documents, labels, "quality", per_class, "quality-sample").select(passages("text").alias("text"), "label").orderBy("text").toPandas()
    network = ByteNetwork().fit(list(sample["text"]), sample["label"].to_numpy(), passes)
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def prepare():
        network = shared.value

        def score(texts: list) -> list[pa.Array]:
            scores = network.probabilities(texts)
            return [pa.array(scores, pa.float64()), pa.array((scores >= keep_from).astype(np.int32), pa.int32())]

        return score

    return add_columns(documents, "text", [StructField("score", DoubleType()), StructField("predicted", IntegerType())], prepare)
