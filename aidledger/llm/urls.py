"""Allow or block URLs by rules, and by character models where no rule fits.

Two Markov models of variable order are counted over the URLs that rules allow
and over those that they block.  A URL that no rule fits is judged by the
difference of its log-likelihoods under both, per character, against a
threshold calibrated on the URLs whose verdict is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.llm.common import without

ORDERS = 5  # a character after 0 to 4 others
CELLS = 1 << 17  # per model and order; longer contexts share cells by hash
WEIGHT = 4.0  # how many observations the shorter context is worth
STEPS = 200  # steps of the calibration per unit of log-likelihood


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or for no `://`."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    host, path = (F.coalesce(F.regexp_extract(url, whole, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits columns host and path, else null (ties: the first in the alphabet)."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(own & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def cells(urls: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """For each character of the URLs: its URL, and by order the cells of context + character and of context."""
    data = [u.encode("utf-8", "replace") + b"\n" for u in urls]
    text = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(data)), [len(d) for d in data])
    place = np.arange(len(text)) - np.repeat(np.cumsum([0, *map(len, data)])[:-1], [len(d) for d in data])
    joint, context, seen = [], [], np.zeros(len(text), np.uint64)
    for order in range(ORDERS):
        if order:
            earlier = np.where(place >= order, np.roll(text, order), 0)
            seen = seen | earlier.astype(np.uint64) << np.uint64(8 * order)
        joint.append(cell(seen | text))
        context.append(cell(seen | np.uint64(255)))
    return owner, joint, context


def cell(packed: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = (packed ^ packed >> np.uint64(23)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(47)).astype(np.int64)


def log_likelihoods(urls: list[str], counts: np.ndarray) -> np.ndarray:
    """Mean log-probability per character of each URL under one model's counts."""
    owner, joint, context = cells(urls)
    chance = np.full(len(owner), 1 / 256)
    for order in range(ORDERS):
        chance = (counts[order, joint[order]] + WEIGHT * chance) / (counts[order, context[order]] + WEIGHT)
    return np.bincount(owner, np.log(np.minimum(chance, 1)), minlength=len(urls)) / np.bincount(owner, minlength=len(urls))


def count_models(known: DataFrame) -> np.ndarray:
    """Character counts of the allowed and the blocked URLs, over every such URL.

    The tables have a fixed number of cells however many URLs there are.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, ORDERS, CELLS), np.int64)
        for batch in batches:
            for allowed, group in batch.groupby("allowed"):
                _, joint, context = cells(list(group["address"]))
                for order in range(ORDERS):
                    total[int(allowed), order] += np.bincount(joint[order], minlength=CELLS) + np.bincount(context[order], minlength=CELLS)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"cell": at, "n": total.ravel()[at]})

    counts = np.zeros(2 * ORDERS * CELLS)
    for at, n in known.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).toLocalIterator():
        counts[at] = n
    return counts.reshape(2, ORDERS, CELLS)


def calibrate(scored: DataFrame) -> float:
    """The threshold that mistakes the smallest share of allowed plus blocked URLs (0 if one kind is missing)."""
    bins = scored.groupBy(F.round(F.col("ratio") * STEPS).cast("int").alias("bin"), "allowed").count().toPandas()
    if bins["allowed"].nunique() < 2:
        return 0.0
    table = bins.pivot_table(index="bin", columns="allowed", values="count", fill_value=0).sort_index()
    share = table / table.sum()
    # Everything from a bin upwards is allowed; the middle of the equally good thresholds is taken.
    mistakes = np.r_[0, share[True].cumsum()] + np.r_[1, 1 - share[False].cumsum()]
    bins = table.index.to_numpy()
    best = np.flatnonzero(np.isclose(mistakes, mistakes.min()))
    low, high = np.r_[bins[0] - 1, bins][best[0]] + 0.5, np.r_[bins, bins[-1] + 1][best[-1]] - 0.5
    return float((low + high) / 2 / STEPS)


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add host, path, rule, ratio and verdict to rows with a `url`.

    `rules` maps `host/path` beginnings to 'allow' or 'block'.  A rule fits its
    host and all subdomains, and the longest fitting one decides.  Without one,
    the verdict is 'allow' where `ratio` (log-likelihood difference per
    character, over the whole URL but its scheme) reaches the calibrated threshold.  URLs without
    `://` have an empty host and path; null URLs are judged as empty text.  Columns
    of these names are replaced.
    """
    added = ["host", "path", "rule", "ratio", "verdict"]
    source = without(pages, [*added, "address"])
    host, path = host_and_path(F.col("url"))
    placed = source.withColumns({"host": host, "path": path}).withColumn("rule", fitting_rule(rules))
    # The scheme says nothing about the page.
    placed = placed.withColumn("address", F.regexp_replace(F.coalesce("url", F.lit("")), "^[^:/?#]*+://", ""))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    known = placed.where("rule is not null").select("address", allowed.alias("allowed"))
    shared = pages.sparkSession.sparkContext.broadcast(count_models(known))

    @F.pandas_udf("double")
    def ratio(address: pd.Series) -> pd.Series:
        if address.empty:
            return pd.Series([], dtype=float)
        blocked, allowed = (log_likelihoods(list(address), counts) for counts in shared.value)
        return pd.Series(allowed - blocked)

    threshold = calibrate(known.select("allowed", ratio("address").alias("ratio")))
    by_rule = reduce(lambda chain, r: chain.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    by_model = F.when(F.col("ratio") >= threshold, "allow").otherwise("block")
    return placed.withColumn("ratio", ratio("address")).withColumn("verdict", F.coalesce(by_rule, by_model)).drop("address")
