"""Feed harmonisation: three differently shaped exports become one ledger
and one funding table.

Every feed row keeps its own seq, offset by a block per kind of leg, so the
combined tables have unique, stable row order.  Stacking is a plain
UNION ALL: equal rows are all kept.  `outer_merge_funding` reproduces the
older full-outer-merge stacking for comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger import config
from aidledger.functions import (
    admin_cost,
    after_first_space,
    block_seq,
    first_word,
    normalise_product_type,
    parse_amount,
    parse_feed_date,
    product_delivery,
    spend_leg_code,
)
from aidledger.schemas import FEED_LEDGER_COLUMNS, MONEY


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _null(dtype: str = "string") -> Column:
    return F.lit(None).cast(dtype)


def voucher_funding(feed: DataFrame) -> DataFrame:
    """One funding row per voucher, on its allocation date."""
    return feed.select(
        "seq",
        parse_feed_date("date_allocated").alias("date"),
        parse_amount("value").alias("value"),
        "funded_by",
    )


def provider_payments(feed: DataFrame) -> DataFrame:
    """Client payments of the provider statement, typed.

    Top-ups and balance lines drop; lines without a product name stay.
    """
    word = first_word("product_name")
    kept = feed.where(word.isNull() | ~word.isin(list(config.NON_PAYMENT_WORDS)))
    return kept.select(
        "seq",
        F.col("payment_id").alias("txn_code"),
        parse_feed_date(first_word("payment_date")).alias("date"),
        after_first_space("payment_date").alias("time"),
        parse_amount("cost").alias("value"),
        "urn",
        normalise_product_type(word).alias("type"),
        product_delivery("product_name").alias("delivery_method"),
        "postcode",
        admin_cost("admin_fee", "vat").alias("admin_cost"),
        F.lit(config.PROVIDER_STORE).alias("store"),
    )


def provider_funding(feed: DataFrame) -> DataFrame:
    """Provider top-ups ('Shop' lines) as funding from the provider's funder."""
    return feed.where(first_word("product_name") == config.TOP_UP_WORD).select(
        block_seq("seq", config.PROVIDER_AWARD_BLOCK).alias("seq"),
        parse_feed_date(first_word("payment_date")).alias("date"),
        parse_amount("credit").alias("value"),
        F.lit(config.PROVIDER_FUNDER).alias("funded_by"),
    )


def referral_funding(feed: DataFrame) -> DataFrame:
    """One funding row per fuel-bank referral."""
    return feed.select(
        block_seq("seq", config.REFERRAL_BLOCK).alias("seq"),
        parse_feed_date("date_submitted").alias("date"),
        parse_amount("award_value").alias("value"),
        F.lit(config.REFERRAL_FUNDER).alias("funded_by"),
    )


def all_funding(voucher_feed: DataFrame, provider_feed: DataFrame, referral_feed: DataFrame | None = None) -> DataFrame:
    """Voucher, top-up and (optionally) referral funding rows, all kept."""
    out = voucher_funding(voucher_feed).unionByName(provider_funding(provider_feed))
    if referral_feed is not None:
        out = out.unionByName(referral_funding(referral_feed))
    return out


def _legs(rows: DataFrame, common: dict[str, Column], legs: list[dict[str, Column]]) -> DataFrame:
    """Emit one row per leg for every input row, in one scan."""
    structs = F.array(*[F.struct(*[c.alias(k) for k, c in leg.items()]) for leg in legs])
    return rows.select(*[c.alias(k) for k, c in common.items()], F.inline(structs)).select(*FEED_LEDGER_COLUMNS)


def voucher_to_ledger(feed: DataFrame) -> DataFrame:
    """Two legs per voucher, both on the allocation date:
    funder -> client (feed seq) and client -> store (code + '_1')."""
    common = {
        "date": parse_feed_date("date_allocated"),
        "time": _null(),
        "type": F.col("type"),
        "value": parse_amount("value"),
        "delivery_method": F.lit(config.VOUCHER_DELIVERY),
        "postcode": _null(),
        "admin_cost": _zero(),
    }
    award = {
        "seq": block_seq("seq", config.VOUCHER_AWARD_BLOCK),
        "txn_code": F.col("voucher_code"),
        "sender": F.col("funded_by"),
        "recipient": F.col("urn"),
    }
    spend = {
        "seq": block_seq("seq", config.VOUCHER_SPEND_BLOCK),
        "txn_code": spend_leg_code("voucher_code"),
        "sender": F.col("urn"),
        "recipient": F.col("store"),
    }
    return _legs(feed, common, [award, spend])


def provider_to_ledger(payments: DataFrame) -> DataFrame:
    """Two legs per provider payment: funder -> client and client -> provider store.

    Time, postcode, delivery method and admin cost are on both legs.
    """
    common = {c: F.col(c) for c in ("date", "time", "type", "value", "delivery_method", "postcode", "admin_cost")}
    award = {
        "seq": block_seq("seq", config.PROVIDER_AWARD_BLOCK),
        "txn_code": F.col("txn_code"),
        "sender": F.lit(config.PROVIDER_FUNDER),
        "recipient": F.col("urn"),
    }
    spend = {
        "seq": block_seq("seq", config.PROVIDER_SPEND_BLOCK),
        "txn_code": spend_leg_code("txn_code"),
        "sender": F.col("urn"),
        "recipient": F.col("store"),
    }
    return _legs(payments, common, [award, spend])


def referral_to_ledger(feed: DataFrame) -> DataFrame:
    """The award leg of each referral: fuel bank -> client, electricity.

    The code is the referral's reference number, not the client's URN.
    """
    return feed.select(
        block_seq("seq", config.REFERRAL_BLOCK).alias("seq"),
        F.col("reference_number").alias("txn_code"),
        parse_feed_date("date_submitted").alias("date"),
        _null().alias("time"),
        F.lit(config.REFERRAL_FUNDER).alias("sender"),
        F.col("urn").alias("recipient"),
        F.lit(config.REFERRAL_TYPE).alias("type"),
        parse_amount("award_value").alias("value"),
        "delivery_method",
        "postcode",
        _zero().alias("admin_cost"),
    )


def own_funded_ledger(voucher_feed: DataFrame, provider_feed: DataFrame) -> DataFrame:
    """Voucher legs plus provider legs."""
    return voucher_to_ledger(voucher_feed).unionByName(provider_to_ledger(provider_payments(provider_feed)))


def harmonised_ledger(voucher_feed: DataFrame, provider_feed: DataFrame, referral_feed: DataFrame) -> DataFrame:
    """All feed legs in the ledger's shape (txn_type and currency are unknown)."""
    legs = own_funded_ledger(voucher_feed, provider_feed).unionByName(referral_to_ledger(referral_feed))
    return legs.withColumns({"txn_type": _null(), "currency": _null()})




def outer_merge_funding(a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    """Stack (date, value, funded_by) rows the way chained full outer merges do.

    Merging on every column makes equal rows fuse or multiply: a triple seen
    x times on one side and y on the other gives x*y rows when both are
    present, else x + y.  Computed on counts per triple, then expanded.
    """
    keys = ["date", "value", "funded_by"]

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    def merge(left: DataFrame, right: DataFrame, lname: str, rname: str, out: str) -> DataFrame:
        r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], rname)
        joined = left.join(r, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys], "full")
        x = F.coalesce(F.col(lname), F.lit(0))
        y = F.coalesce(F.col(rname), F.lit(0))
        n = F.when((x > 0) & (y > 0), x * y).otherwise(x + y)
        return joined.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys], n.alias(out))

    ab = merge(counted(a, "_a"), counted(b, "_b"), "_a", "_b", "_ab")
    abc = merge(ab, counted(c, "_c"), "_ab", "_c", "_n")
    # A triple can stand for a product of two large counts.  Expand in two
    # steps -- first into chunks of at most `chunk` copies, spread over the
    # cluster, then each chunk into its copies -- so no task generates an
    # unbounded number of rows from one input row.
    chunk = 10_000
    chunks = abc.select(
        *keys,
        F.col("_n").cast("long").alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), ((F.col("_n") - 1) / chunk).cast("long"))).alias("_chunk"),
    )
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * chunk)
    spread = chunks.repartition("_chunk", *keys)
    return spread.select(*keys, F.explode(F.sequence(F.lit(1).cast("long"), size))).select(*keys)


def feed_rejects(voucher_feed: DataFrame, provider_feed: DataFrame, referral_feed: DataFrame) -> DataFrame:
    """Feed fields whose date or amount is null or unreadable: feed, seq, field, raw_value."""
    product = first_word("product_name")
    credit, balance_line = product == "Shop", product.isin("Starting", "End")
    always, award = F.lit(True), ~F.coalesce(credit, F.lit(False))
    checks = (
        ("voucher_feed", voucher_feed, {"date_allocated": always, "value": always}, "date_allocated"),
        ("referral_feed", referral_feed, {"date_submitted": always, "award_value": always}, "date_submitted"),
        (
            "provider_feed",
            provider_feed.where(~F.coalesce(balance_line, F.lit(False))),
            {"payment_date": always, "credit": ~award, "cost": award, "admin_fee": award, "vat": award},
            "payment_date",
        ),
    )
    parts = []
    for feed, rows, fields, day in checks:
        faults = []
        for field, applies in fields.items():
            readable = parse_feed_date(first_word(field) if field == "payment_date" else field) if field == day else parse_amount(field)
            fault = F.struct(F.lit(field).alias("field"), F.col(field).alias("raw_value"))
            faults.append(F.when(applies & readable.isNull(), fault))
        listed = rows.select(F.lit(feed).alias("feed"), "seq", F.explode(F.array_compact(F.array(*faults))).alias("_fault"))
        parts.append(listed.select("feed", "seq", "_fault.field", "_fault.raw_value"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
