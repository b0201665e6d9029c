"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("low")).select("node", F.least("node", "low").alias("least"))
    larger = links.select(F.col("low").alias("node"), F.col("node").alias("larger"))
    # A link is stored from the larger node to the smaller, so these are all larger neighbours.
    return larger.join(least, "node").select(F.col("larger").alias("node"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    others = links.join(least, "node").where(F.col("low") != F.col("least")).select(F.col("low").alias("node"), "least")
    return others.union(least).select("node", F.col("least").alias("low"))


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """Smallest reachable node for every node that has a link: columns node, component.

    `links` has two columns of node numbers; direction, repeats and links from a
    node to itself do not matter.  Every round is written to the shared folder,
    and the number of rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns)
    current = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), job)
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == seen:
            return current.select("node", F.col("low").alias("component"))
        seen = mark
        current = stored(_small_star(_large_star(current).where("node != low").distinct()).distinct(), job)
