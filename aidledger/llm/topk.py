"""Exact top-k inner products by MaxScore.

The components of a query are its terms, and the component lists of a block of
vectors are their postings.  The most that a term can add is known per block.
Terms are split by these bounds: those that together could not lift a vector
into the best k so far are non-essential.  The essential ones are added up for
the whole block, and the others are probed only for vectors that can still
compete.  Results of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidledger.llm.common import stored

# Memory for the vectors and for the queries that one task compares.
VECTOR_BYTES = 4 << 20
QUERY_BYTES = 32 << 20


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable vectors as whole numbers: floor(scale * x) for each component x."""
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(usable).select("vec_id", whole.alias("vector")).distinct()


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def best_of_block(query: np.ndarray, own: int, ids: np.ndarray, block: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best vectors of a block for one query (ties: smaller id), by MaxScore.

    `ids` ascends; an id that occurs several times counts with its best vector.
    """
    most = np.maximum(query * low, query * high)
    spread = most - np.minimum(query * low, query * high)
    order = np.argsort(-spread, kind="stable")
    # A first bar: the k-th best of a few vectors with different ids, scored in full.
    few = ids[: 8 * k]
    some = block[: 8 * k][(np.diff(few, prepend=few[0] - 1) != 0) & (few != own)] @ query
    bar = np.partition(some, -k)[-k] if len(some) >= k else -np.inf
    rest = np.r_[np.cumsum(most[order][::-1])[::-1], 0]
    least = np.r_[0, np.cumsum((most - spread)[order])]
    # Essential: as many terms as it takes until an average vector may fall below the bar.
    essential = min(len(order), int(np.searchsorted(-(least / 2 + rest), -bar)) + 1) if np.isfinite(bar) else len(order)
    scores = block[:, order[:essential]] @ query[order[:essential]]
    alive = np.flatnonzero((scores + rest[essential] >= bar) & (ids != own))
    scores = scores[alive] + block[np.ix_(alive, order[essential:])] @ query[order[essential:]]
    top = np.lexsort((ids[alive], -scores))
    best = top[np.sort(np.unique(ids[alive][top], return_index=True)[1])[:k]]
    return ids[alive][best], scores[best]


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, vector_bytes: int = VECTOR_BYTES, query_bytes: int = QUERY_BYTES
) -> DataFrame:
    """The k largest inner products of each query with all other vectors.

    `is_query` is a condition on vec_id.  Vectors that are null or hold null or
    non-finite components take no part.  Where an id has several vectors, the
    best match counts, and its smallest vector asks.  Columns: query_id, rank
    (from 1), vec_id, score; ties go to the smaller vec_id.  Queries and vectors
    meet block by block, so no task holds more than one block of each; the table
    is dealt out once per block of queries.  Scores are exact up to 2**53.
    """
    whole = stored(quantised(vectors, scale), "vectors")
    count, width = whole.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    queries = whole.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks, query_blocks = (max(1, -(-n * 8 * width // size)) for n, size in ((count, vector_bytes), (queries.count(), query_bytes)))

    def spread(rows: DataFrame, own: str, owns: int, other: str, others: int) -> DataFrame:
        dealt = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(owns)).cast("int")
        return rows.withColumns({own: dealt, other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64),) * 3]
        if len(block) and len(asked):
            block = block.sort_values("vec_id")
            ids, values = block["vec_id"].to_numpy(), matrix(block["vector"], width)
            low, high = values.min(axis=0), values.max(axis=0)
            for own, query in zip(asked["vec_id"].to_numpy(), matrix(asked["vector"], width), strict=True):
                best, scores = best_of_block(query, own, ids, values, low, high, k)
                found.append((np.full(len(best), own), best, scores.astype(np.int64)))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    sides = [spread(whole, "block", blocks, "queries", query_blocks), spread(queries, "queries", query_blocks, "block", blocks)]
    found = (
        sides[0].groupBy("block", "queries").cogroup(sides[1].groupBy("block", "queries")).applyInPandas(search, "query_id long, vec_id long, score long")
    )
    # Dealt by query once, for both steps.
    best = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
