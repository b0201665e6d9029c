"""Token ids in flat binary shards, with a perfect-hash index from key to place.

Payload files hold nothing but little-endian ids, document after document in
ascending order of their key.  Beside them lies an index: keys fall into small
buckets by hash, and each bucket stores a minimal perfect hash function and,
for every slot, a fingerprint of the key and the shard, offset and length of its
ids.  A lookup costs one hash, one slot and one read, whatever the corpus size,
and the fingerprint tells apart keys that were never stored.

A folder of shards holds
    ids-*.bin      payload, one file per task that wrote
    index-*.bin    packed buckets, one file per task that wrote
    documents/     place of every document, as written (Parquet)
    shards/        file, first position and size of each shard (Parquet)
    buckets/       file and place of each bucket (Parquet)
Files are named by the attempt that wrote them; a file left by a failed attempt
is listed nowhere and so never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidledger.llm.bpe import BYTE_LETTERS
from aidledger.llm.common import ROWS_AT_ONCE, Memo

KEYS_PER_BUCKET = 2048
READ_AHEAD = 8 << 20
LAST_LATIN = "\u024f"
PLACE = "doc_id long, copy int, shard int, place long, n_tokens long"
ENTRY = np.dtype([("fingerprint", "<u8"), ("shard", "<i4"), ("place", "<i8"), ("length", "<i8")])


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith(("file:", "/")) else os.path.abspath(path))


# --- encoding -------------------------------------------------------------------------------


@lru_cache(maxsize=2)
def loaded(definition: str):
    """The tokenizer and the ids of the pieces seen so far, once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    return PieceEncoder(Tokenizer.from_str(definition))


class PieceEncoder(dict):
    """Ids of whole texts, put together from pieces between single spaces.

    Byte-level tokenizers always cut before a space that a word follows, so the
    pieces encode alike alone and in their text; equal ones are encoded once.
    Texts with longer runs of white space go to the tokenizer whole.
    """

    limit = 1_200_000

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.marks = Memo(self.ids, 10_000)

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        value = self[piece] = self.piece_ids(piece)
        return value

    def piece_ids(self, piece: str) -> bytes:
        """Ids of a piece that follows a space.

        A run of letters is one word to the tokenizer, so it goes straight to the
        merges, and full stops and commas after it are words of their own.
        """
        word = piece.rstrip(".,")
        if not word.isalpha() or max(word) > LAST_LATIN:
            return self.ids(" " + piece)
        if word != piece:
            return self[word] + self.marks[piece[len(word) :]]
        letters = "".join([BYTE_LETTERS[b] for b in b" " + word.encode()])
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, "<u4")
        pieces = text.split(" ")
        if len(text.split()) != len(pieces) + text.count("\n"):
            return np.frombuffer(self.ids(text), "<u4")
        return np.frombuffer(self.ids(pieces[0]) + b"".join(map(self.__getitem__, pieces[1:])), "<u4")


# --- minimal perfect hashing ----------------------------------------------------------------


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Another 64-bit hash of each hash, one for every level."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash function over distinct 64-bit keys.

    On each level the remaining keys are thrown at twice as many cells; those
    alone in their cell are settled, the others go on to the next level.
    """
    levels = []
    while len(keys):
        cell = mixed(keys, len(levels)) % np.uint64(2 * len(keys))
        alone = np.bincount(cell.astype(np.int64), minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[cell.astype(np.int64)]]
    return levels


def slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each key, 0 to n-1 without gaps; -1 where no level settles it."""
    out = np.full(len(keys), -1, dtype=np.int64)
    rest, before = np.arange(len(keys)), 0
    for number, alone in enumerate(levels):
        cell = (mixed(keys[rest], number) % np.uint64(len(alone))).astype(np.int64)
        settled = alone[cell]
        out[rest[settled]] = before + np.cumsum(alone)[cell[settled]] - 1
        rest, before = rest[~settled], before + int(alone.sum())
    return out


def told_apart(keys: np.ndarray, fingerprints: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of a bucket's keys; from seed 1 on their fingerprints take part, which tells keys of equal hash apart."""
    return mixed(keys ^ mixed(fingerprints, seed), seed) if seed else keys


def pack_bucket(keys: np.ndarray, entries: np.ndarray) -> bytes:
    """A bucket as bytes: seed, number of levels, their sizes, their bits, then the entries by slot."""
    seed = 0
    while len(np.unique(hashes := told_apart(keys, entries["fingerprint"], seed))) < len(keys):
        seed += 1
        if seed > 64:
            raise ValueError("a key occurs twice")
    levels = build_levels(hashes)
    ordered = np.zeros(len(entries), ENTRY)
    ordered[slots(hashes, levels)] = entries
    head = np.array([seed, len(levels), *map(len, levels)], "<i4")
    return head.tobytes() + b"".join(np.packbits(x).tobytes() for x in levels) + ordered.tobytes()


def unpack_bucket(data: bytes) -> tuple[int, list[np.ndarray], np.ndarray]:
    seed, count = map(int, np.frombuffer(data, "<i4", 2))
    sizes = np.frombuffer(data, "<i4", count, 8)
    at, levels = 4 * (count + 2), []
    for size in sizes:
        n = -(-int(size) // 8)
        levels.append(np.unpackbits(np.frombuffer(data, np.uint8, n, at), count=int(size)).astype(bool))
        at += n
    return seed, levels, np.frombuffer(data, ENTRY, offset=at)


# --- writing --------------------------------------------------------------------------------


def keyed(frame: DataFrame, buckets: int) -> DataFrame:
    """Add the hash, the fingerprint and the bucket of each (doc_id, copy) key."""
    key = [F.coalesce("doc_id", F.lit(-1)), F.col("doc_id").isNull(), F.col("copy")]
    return frame.withColumns({"hash": F.xxhash64(*key), "fingerprint": F.xxhash64(F.lit("fingerprint"), *key)}).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit("bucket"), "hash"), F.lit(buckets)).cast("int")
    )


def write_shards(documents: DataFrame, definition: str, path: str, end_id: int = 0) -> None:
    """Encode whole texts and write payload and index into a new folder.

    `definition` is the content of a byte-level tokenizer file; `end_id` closes
    every document.  Null texts count as empty.  Documents with a null id come
    first.  Rows with one id are copies 0, 1, ... of it in the order of their
    texts, and each has a key of its own.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        encoder = loaded(shared.value)
        wide = Tokenizer.get_vocab_size(encoder.tokenizer) > 1 << 16
        shard = TaskContext.get().partitionId()
        system, folder = open_folder(path)
        name = f"ids-{shard:06d}-{uuid.uuid4().hex}.{'u4' if wide else 'u2'}.bin"
        place, last, copy, out = 0, object(), 0, None
        try:
            for whole in batches:
                for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                    rows, parts = [], []
                    for doc_id, text in zip(*(c.to_pylist() for c in whole.slice(start, ROWS_AT_ONCE).columns), strict=True):
                        ids = np.append(encoder.encode(text), np.uint32(end_id))
                        copy = copy + 1 if doc_id == last else 0
                        last = doc_id
                        rows.append((doc_id, copy, shard, place, len(ids), name))
                        parts.append(ids.astype("<u4" if wide else "<u2").tobytes())
                        place += len(ids)
                    out = out or system.open_output_stream(f"{folder}/{name}", compression=None)
                    out.write(b"".join(parts))
                    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                        names=["doc_id", "copy", "shard", "place", "n_tokens", "file"],
                    )
        finally:
            if out:
                out.close()

    prepare_folder(path)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, PLACE + ", file string").write.parquet(f"{path}/documents")
    places = spark.read.parquet(f"{path}/documents")
    sizes = places.groupBy("shard", "file").agg(F.sum("n_tokens").alias("ids"), F.count("*").alias("documents"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes.withColumn("first", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{path}/shards")
    buckets = max(1, -(-places.count() // KEYS_PER_BUCKET))
    write_index(keyed(places, buckets), buckets, path)


def prepare_folder(path: str) -> None:
    system, folder = open_folder(path)
    system.create_dir(folder, recursive=True)


def write_index(places: DataFrame, buckets: int, path: str) -> None:
    """Write the buckets of all keys; each task packs its buckets into one file."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = open_folder(path)
        name, at, rows, out = f"index-{uuid.uuid4().hex}.bin", 0, [], None
        for bucket, group in whole_groups(batches, "bucket"):
            entries = np.zeros(len(group), ENTRY)
            entries["fingerprint"] = group["fingerprint"].to_numpy().view(np.uint64)
            entries["shard"], entries["place"], entries["length"] = group["shard"], group["place"], group["n_tokens"]
            data = pack_bucket(group["hash"].to_numpy().view(np.uint64), entries)
            out = out or system.open_output_stream(f"{folder}/{name}", compression=None)
            out.write(data)
            rows.append((bucket, name, at, len(data)))
            at += len(data)
        if out:
            out.close()
        yield pd.DataFrame(rows, columns=["bucket", "index_file", "index_at", "index_size"])

    chosen = places.select("bucket", "hash", "fingerprint", "shard", "place", "n_tokens")
    chosen.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(
        pack, "bucket int, index_file string, index_at long, index_size long"
    ).withColumn("buckets", F.lit(buckets)).write.parquet(f"{path}/buckets")


def whole_groups(batches: Iterator[pd.DataFrame], column: str) -> Iterator[tuple[int, pd.DataFrame]]:
    """Groups of equal neighbours in a sorted stream of batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for value, group in batch.groupby(column, sort=False):
            if held and held[0][column].iloc[0] != value:
                yield held[0][column].iloc[0], pd.concat(held)
                held = []
            held.append(group)
    if held:
        yield held[0][column].iloc[0], pd.concat(held)


# --- reading --------------------------------------------------------------------------------


class Payload:
    """Ids of one payload file, read ahead in large pieces when the places ascend."""

    def __init__(self, system: fs.FileSystem, path: str):
        self.file = system.open_input_file(path)
        self.kind = np.dtype("<u4" if path.endswith(".u4.bin") else "<u2")
        self.start, self.held = 0, b""

    def ids(self, place: int, length: int) -> np.ndarray:
        start, size = place * self.kind.itemsize, length * self.kind.itemsize
        if start < self.start or start + size > self.start + len(self.held):
            self.file.seek(start)
            self.start, self.held = start, self.file.read(max(size, READ_AHEAD))
        return np.frombuffer(self.held, self.kind, length, start - self.start)


def find(keys: DataFrame, path: str) -> DataFrame:
    """Look keys up in the index: `keys` plus file, shard, place, n_tokens and start.

    `keys` has doc_id and copy.  Keys that were never stored are left out.
    """
    spark = keys.sparkSession
    directory, shards = spark.read.parquet(f"{path}/buckets"), spark.read.parquet(f"{path}/shards")
    buckets = (directory.select("buckets").first() or [1])[0]
    asked = keyed(keys.select("doc_id", "copy"), buckets).join(directory, "bucket")

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = open_folder(path)
        for batch in batches:
            for (name, at, size), group in batch.groupby(["index_file", "index_at", "index_size"], sort=False):
                with system.open_input_file(f"{folder}/{name}") as file:
                    seed, levels, entries = unpack_bucket(file.read_at(int(size), int(at)))
                hashes, fingerprints = (group[c].to_numpy().view(np.uint64) for c in ("hash", "fingerprint"))
                slot = slots(told_apart(hashes, fingerprints, seed), levels)
                known = (slot >= 0) & (entries["fingerprint"][slot] == fingerprints)
                hit = entries[slot[known]]
                yield group.loc[known, ["doc_id", "copy"]].assign(shard=hit["shard"], place=hit["place"], n_tokens=hit["length"])

    found = asked.sortWithinPartitions("index_file", "index_at").mapInPandas(look, PLACE)
    return found.join(shards.select("shard", "file", "first"), "shard").withColumn("start", F.col("first") + F.col("place"))


def read_documents(keys: DataFrame, path: str, with_ids: bool = True) -> DataFrame:
    """Ids of the asked documents, through the index: doc_id, copy, start, n_tokens, ids_crc32 and ids.

    `start` counts the ids of all documents before this one, and `ids_crc32` is
    the unsigned CRC-32 of the ids as little-endian 32-bit integers.  Without
    `with_ids` the ids are read and summed up but not returned.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = open_folder(path)
        name, payload = None, None
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.iloc[at : at + ROWS_AT_ONCE]
                ids = []
                for file, place, length in zip(batch["file"], batch["place"], batch["n_tokens"], strict=True):
                    if file != name:
                        name, payload = file, Payload(system, f"{folder}/{file}")
                    ids.append(payload.ids(place, length).astype("<u4"))
                out = batch[["doc_id", "copy", "start", "n_tokens"]].assign(ids_crc32=[zlib.crc32(x.tobytes()) for x in ids])
                yield out.assign(ids=ids) if with_ids else out

    # The places are small but what they point to is not, so the number of tasks follows the payload.
    files = max(1, keys.sparkSession.read.parquet(f"{path}/shards").count())
    places = find(keys, path).repartition(files, "file", F.floor(F.col("place") / (READ_AHEAD // 4))).sortWithinPartitions("file", "place")
    return places.select("doc_id", "copy", "start", "n_tokens", "file", "place").mapInPandas(
        read, "doc_id long, copy int, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    )


def stored_keys(spark: SparkSession, path: str) -> DataFrame:
    """Key of every document of a folder."""
    return spark.read.parquet(f"{path}/documents").select("doc_id", "copy")
