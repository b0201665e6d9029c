"""Prepare a document table for training: filter, deduplicate, decontaminate, encode.

`STAGES` names the steps in order.  Each takes a session, the documents that the
step before it kept, and the folder of tables, and returns the documents that go
on; the last one returns their token ids.  `run` applies them to the stored
documents and writes every step's result to the shared folder, so that a lost
executor costs no more than the current step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.llm.bpe import encode_and_decode
from aidledger.llm.common import read_table, stored
from aidledger.llm.decontamination import remove_leaks
from aidledger.llm.jobs import digests, tokenizer_definition
from aidledger.llm.quality import score_quality
from aidledger.llm.simhash import keep_one_of_each_group
from aidledger.llm.toxicity import score_toxicity


def keep_predicted(documents: DataFrame, score: Callable[[DataFrame], DataFrame], value: int) -> DataFrame:
    """Documents to which a scoring operator gives `value`, with their own columns unchanged."""
    names = documents.columns
    apart = documents.toDF(*[f"own_{n}" if n.lower() in ("score", "predicted") else n for n in names])
    return score(apart).where(F.col("predicted") == value).select(*apart.columns).toDF(*names)


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    labels = read_table(spark, folder, "labels")
    return keep_predicted(documents, lambda d: score_toxicity(d, labels), 0)


def drop_poor(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    labels = read_table(spark, folder, "labels")
    return keep_predicted(documents, lambda d: score_quality(d, labels), 1)


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each_group(documents, width=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return remove_leaks(documents, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    encoded = encode_and_decode(documents.select("doc_id", "text"), tokenizer_definition("word_bpe_49k.json"))
    return digests(encoded, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; returns the last one's result."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), f"corpus-{name.replace(' ', '-')}")
    return documents
