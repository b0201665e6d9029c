"""Lookups behind the wallet forms, answered for a whole batch of requests.

Each per-record existence check or find-one of the forms becomes a set
operation: semi and anti joins, and lowest-seq picks done as aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger import config
from aidledger.operators.ordering import first_per_key, row_number_by
from aidledger.schemas import REPORT_COLUMNS


def null_safe_keys(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition matching each (left, right) column pair, null equal to null."""
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def party_wallets(wallets: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """A party's wallet: the lowest-seq wallets row for each urn.

    Pass `columns` to carry only those fields through the shuffle (wallet
    comments can run to thousands of words).
    """
    if columns is not None:
        wallets = wallets.select("seq", "urn", *[c for c in columns if c not in ("seq", "urn")])
    return first_per_key(wallets, ["urn"])


def party_wallet_seq(wallets: DataFrame) -> DataFrame:
    """(urn, _target): the seq of each party's wallet, a plain min aggregate."""
    return wallets.groupBy("urn").agg(F.min("seq").alias("_target"))


def type_balances(wallets: DataFrame, columns: dict[str, str] = config.BALANCE_COLUMNS) -> DataFrame:
    """(urn, type, balance, wallet_seq) for every party wallet and voucher type.

    The balance is null where the wallet has no such field.
    """
    legs = F.array(
        *[
            F.struct(F.lit(t).alias("type"), F.col(c).alias("balance"))
            for t, c in columns.items()
        ]
    )
    return party_wallets(wallets, list(columns.values())).select("urn", F.col("seq").alias("wallet_seq"), F.inline(legs))


def wallet_balances(wallets: DataFrame, fields: dict[str, str] = config.WALLET_FIELDS) -> DataFrame:
    """Long form: one row per wallets row and balance field that holds a value."""
    legs = F.array(*[F.struct(F.lit(label).alias("balance_type"), F.col(c).alias("balance")) for c, label in fields.items()])
    return wallets.select("seq", "urn", F.inline(legs)).where(F.col("balance").isNotNull())


def attach_balance(requests: DataFrame, wallets: DataFrame, house: str = config.HOUSE) -> DataFrame:
    """Each request's recipient and house balance for the requested type.

    Null when the wallet is missing, the type is not a balance type, or the
    field is null.  The house side is at most one row per type.
    """
    balances = type_balances(wallets)
    rb = balances.select(F.col("urn").alias("_r_urn"), F.col("type").alias("_r_type"), F.col("balance").alias("recipient_balance"))
    hb = balances.where(F.col("urn") == house).select(F.col("type").alias("_h_type"), F.col("balance").alias("house_balance"))
    joined = requests.join(
        rb, (requests["recipient"] == rb["_r_urn"]) & (requests["type"] == rb["_r_type"]), "left"
    ).join(F.broadcast(hb), F.col("type") == F.col("_h_type"), "left")
    return joined.drop("_r_urn", "_r_type", "_h_type").withColumn(
        "has_wallet", F.col("recipient_balance").isNotNull()
    )


def find_allocation(
    reversals: DataFrame,
    ledger: DataFrame,
    keys: Sequence[str] = ("recipient", "type", "date", "time"),
) -> DataFrame:
    """For each undo request, the lowest-seq ledger row equal on `keys` (null equals null).

    The ledger is first cut to the keys that requests name (a semi join),
    then reduced to its first row per key with an aggregate.
    """
    keys = list(keys)
    wanted = reversals.select(*[F.col(k).alias(f"_w_{k}") for k in keys]).distinct()
    named = ledger.select("seq", "value", *keys).join(
        wanted, null_safe_keys(ledger, wanted, [(k, f"_w_{k}") for k in keys]), "left_semi"
    )
    firsts = first_per_key(named, keys).select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], F.col("seq").alias("matched_seq"), F.col("value").alias("matched_value")
    )
    joined = reversals.join(firsts, null_safe_keys(reversals, firsts, [(k, f"_m_{k}") for k in keys]), "left")
    return joined.select(reversals["seq"], "matched_seq", "matched_value")


def find_wallets(requests: DataFrame, wallets: DataFrame) -> DataFrame:
    """Every wallets row whose urn some request names (each row once)."""
    named = requests.select(F.col("urn").alias("_want")).where(F.col("_want").isNotNull()).distinct()
    return wallets.join(named, wallets["urn"] == named["_want"], "left_semi")


def find_vouchers(voucher_requests: DataFrame, feed: DataFrame) -> DataFrame:
    """The lowest-seq voucher for each code named by a removal request."""
    codes = (
        voucher_requests.where((F.col("action") == "remove") & F.col("voucher_code").isNotNull())
        .select(F.col("voucher_code").alias("_code"))
        .distinct()
    )
    named = feed.join(codes, feed["voucher_code"] == codes["_code"], "left_semi")
    return first_per_key(named, ["voucher_code"])


def donations_on_day(donation_requests: DataFrame, donations: DataFrame) -> DataFrame:
    """For each reversal request, every donation of its funder on its date."""
    reqs = donation_requests.where(
        (F.col("action") == "reverse") & F.col("funded_by").isNotNull() & F.col("date").isNotNull()
    ).select(F.col("seq").alias("request_seq"), F.col("funded_by").alias("_f"), F.col("date").alias("_d"))
    joined = reqs.join(donations, (donations["funded_by"] == reqs["_f"]) & (donations["date"] == reqs["_d"]))
    return joined.select("request_seq", *donations.columns)


def donation_history(donations: DataFrame, funder: str = "Foodbank") -> DataFrame:
    """A funder's donations, newest first (undated last), with their position."""
    rows = donations.where(F.col("funded_by") == funder)
    newest_first = {"_undated": F.col("date").isNull(), "_age": -F.unix_date("date")}
    ranked = row_number_by(rows.withColumns(newest_first), [], [*newest_first, "seq"], out="position")
    return ranked.select("position", *donations.columns)


def transactions_on_day(reversals: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each undo request, what its client sent and received on its date.

    The two lists are independent: either may be empty, and a self-transfer
    appears in both.  The ledger is scanned once: each row becomes a 'sent'
    leg keyed by its sender and a 'received' leg keyed by its recipient, and
    the legs are joined to the requests on (party, date).
    """
    reqs = reversals.where(F.col("recipient").isNotNull() & F.col("date").isNotNull()).select(
        F.col("seq").alias("request_seq"), F.col("recipient").alias("_party"), F.col("date").alias("_day")
    )
    roles = F.array(
        F.struct(F.col("sender").alias("_leg_party"), F.lit("sent").alias("role")),
        F.struct(F.col("recipient").alias("_leg_party"), F.lit("received").alias("role")),
    )
    legs = ledger.select("seq", *REPORT_COLUMNS, F.inline(roles)).where(F.col("_leg_party").isNotNull())
    matched = reqs.join(legs, (legs["_leg_party"] == reqs["_party"]) & (legs["date"] == reqs["_day"]))
    return matched.select("request_seq", "role", "seq", *REPORT_COLUMNS)


def codes_held(ledger: DataFrame, requests: DataFrame, column: str = "txn_code") -> DataFrame:
    """Distinct codes of `requests` that the ledger already holds, as `_held`.

    The ledger is cut to the requested codes first, with a semi join against
    the much smaller request table, so no distinct or shuffle runs over the
    whole ledger.
    """
    wanted = requests.select(F.col(column).alias("_want")).where(F.col("_want").isNotNull()).distinct()
    held = ledger.select(F.col(column).alias("_held")).join(wanted, F.col("_held") == F.col("_want"), "left_semi")
    return held.distinct()


def unused_codes(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Requests whose code is null or not yet in the ledger."""
    held = codes_held(ledger, requests)
    fresh = requests.join(held, requests["txn_code"] == held["_held"], "left_anti")
    return fresh.select("seq", "txn_code", "recipient", "value")


def wallet_conflicts(wallet_requests: DataFrame, wallets: DataFrame) -> DataFrame:
    """Whether each opening request's urn or username is already taken by a wallet."""
    opens = wallet_requests.where(F.col("action") == "open")
    urns = wallets.select(F.col("urn").alias("_urn")).where(F.col("_urn").isNotNull()).distinct()
    names = wallets.select(F.col("username").alias("_name")).where(F.col("_name").isNotNull()).distinct()
    flagged = opens.join(urns, opens["urn"] == urns["_urn"], "left").join(
        names, opens["username"] == names["_name"], "left"
    )
    conflict = F.when(F.col("_urn").isNotNull(), F.lit("urn_exists")).when(
        F.col("_name").isNotNull(), F.lit("username_taken")
    )
    return flagged.select("seq", "urn", "username", conflict.alias("conflict"))


def party_transactions_on_day(ledger: DataFrame, party: str, day: str) -> DataFrame:
    """What one party sent and received on one date (the single-form lookup).

    Either list may be empty; a self-transfer appears in both.
    """
    one = ledger.sparkSession.createDataFrame([(0, party, day)], "seq long, recipient string, date string")
    request = one.select("seq", "recipient", F.col("date").cast("date").alias("date"))
    return transactions_on_day(request, ledger).drop("request_seq")


def allocation_for(ledger: DataFrame, recipient: str, type_: str, day: str, time: str) -> DataFrame:
    """The award an undo form points at: the lowest-seq row with these fields."""
    rows = ledger.where(
        (F.col("recipient") == recipient)
        & (F.col("type") == type_)
        & (F.col("date") == F.lit(day).cast("date"))
        & (F.col("time") == time)
    )
    return first_per_key(rows.withColumn("_one", F.lit(1)), ["_one"]).drop("_one")


def funder_donations_on_day(donations: DataFrame, funder: str, day: str, time: str | None = None) -> DataFrame:
    """A funder's donations on one date, optionally within one HH:MM minute."""
    rows = donations.where((F.col("funded_by") == funder) & (F.col("date") == F.lit(day).cast("date")))
    return rows if time is None else rows.where(F.col("time") == time)
