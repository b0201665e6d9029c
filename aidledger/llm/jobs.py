"""Corpus jobs over stored tables: each takes a session and a folder of tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.llm.bpe import encode_and_decode
from aidledger.llm.common import held_out, read_table, stored
from aidledger.llm.conversations import apply_audits, audit_conversations
from aidledger.llm.decontamination import find_leaks
from aidledger.llm.extraction import extract_text
from aidledger.llm.quality import score_quality
from aidledger.llm.repetition import add_runs
from aidledger.llm.shards import read_documents, stored_keys, write_shards
from aidledger.llm.simhash import group_near_copies
from aidledger.llm.topk import top_products
from aidledger.llm.toxicity import score_toxicity
from aidledger.llm.urls import judge_urls
from aidledger.llm.versions import compare_versions
from aidledger.llm.warc import read_archives, write_archives
from aidledger.session import run_dir


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id shards and read every one back through the index."""
    path = run_dir(spark, "token-shards")
    write_shards(read_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"), path)
    rows = read_documents(stored_keys(spark, path), path, with_ids=False)
    return rows.select("doc_id", "start", "n_tokens", "ids_crc32", "copy")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(documents, read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digests of every document's token ids and of the text decoded from them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return digests(encode_and_decode(documents, tokenizer_definition("word_bpe_49k.json")))


def digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Number of ids, and SHA-256 of the ids in decimal and of the decoded text; `more` columns are kept."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        *more,
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    grouped = group_near_copies(read_table(spark, folder, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in documents, verbatim or with changed values."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC archives and read the archives back."""
    path = run_dir(spark, "page-archives")
    files = write_archives(read_table(spark, folder, "pages"), path)
    records = read_archives(spark, files, path, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "ratio")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its strongest one, and digests of all runs and of the collapsed text.

    The strongest run has the greatest length in periods (ties: smallest start,
    then period); documents without runs have nulls there.
    """
    order = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("share"), -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    marked = add_runs(documents.select("doc_id", "text")).withColumn("best", F.array_max(order)["run"])
    return marked.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every chat written as `role:text` lines; its rows must stream by in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chat, digest = False, None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if not known or conv_id != chat:
                    if known:
                        done.append((chat, digest.hexdigest()))
                    known, chat, digest = True, conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.string()))], names=["conv_id", "sha256"])
        if known:
            yield pa.RecordBatch.from_arrays([pa.array([chat], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    return turns.mapInArrow(run, "conv_id long, sha256 string")


def repaired_chats(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for every conv_id of `ids`; zeros for chats without rows."""
    audits = stored(audit_conversations(rows), "chat-audits")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    # One row per chat from each side; stacking them needs no join, so null ids meet too.
    sides = audits.unionByName(text_digests(apply_audits(rows, audits)), True).unionByName(ids.select("conv_id").distinct(), True)
    return sides.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )


def version_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprints of documents (`text`) and of their edited texts (`edited`), and how alike they are to these and to `next`."""
    sized = versions.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "text",
        "edited",
        "next",
    )
    compared = compare_versions(sized, "text", ["edited", "next"])
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        F.col("edited_likeness").alias("near_edited"),
        F.col("next_likeness").alias("near_next"),
    )
