"""Wallet upkeep as batch jobs: allocate, undo, open, close, settle, donate.

Each operator takes a table of requests in seq order and returns the status
of every request plus the next version of each table it changes, as lazy
frames.  Writing them (and publishing two tables together) is the caller's
step; see `aidledger.plans.upkeep`.

Balance changes are summed per (wallet, field) before they touch the
wallet table, so a party named by millions of requests costs one row per
task before the shuffle.  Only a party's wallet -- the lowest-seq wallets
row with its urn -- ever changes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger import config
from aidledger.functions import entry_stamp, transaction_code
from aidledger.operators.lookups import (
    attach_balance,
    codes_held,
    null_safe_keys,
    party_wallet_seq,
    party_wallets,
    type_balances,
)
from aidledger.operators.ordering import row_number_by, running_sum
from aidledger.schemas import LEDGER, MONEY, TOTAL, VOUCHER_FEED, WALLETS


# Balance type of wallets that hold one balance for everything.
SINGLE = config.WALLET_FIELDS["balance"]


@dataclass
class Upkeep:
    """Outcome of one batch.

    `status` has one row per request.  `tables` holds the next full version
    of each small table the batch changes (wallets, or a table rows were
    removed from); `appended` holds only the new rows of an append-only
    change, so a growing ledger is never rewritten to add a few rows.
    `removed` lists the rows taken out of a table by seq, with the named
    column that tells which part of the table they stand in.
    `moves` lists every change that a request makes to a balance: its seq, urn,
    type ('Balance' for a single balance) and delta.  A change that finds no such
    balance has no effect.
    """

    status: DataFrame
    tables: dict[str, DataFrame]
    appended: dict[str, DataFrame]
    removed: dict[str, tuple[DataFrame, str]] = field(default_factory=dict)
    moves: DataFrame | None = None


def append_after(existing: DataFrame | int, rows: DataFrame, order: str = "seq") -> DataFrame:
    """Give `rows` new seq values continuing after the largest seq of `existing`
    (or after that number), in `order` order (1-based rank).  The largest seq is a scalar subquery."""
    if isinstance(existing, int):
        base = F.lit(existing)
    else:
        base = existing.agg(F.coalesce(F.max("seq"), F.lit(0)).cast("long")).scalar()
    ranked = row_number_by(rows, [], [order], out="_rank")
    return ranked.withColumn("seq", (base + F.col("_rank")).cast("long")).drop("_rank")


def apply_type_deltas(
    wallets: DataFrame, deltas: DataFrame, columns: dict[str, str] = config.BALANCE_COLUMNS
) -> DataFrame:
    """Add summed (urn, type, delta) changes to each party wallet's type fields.

    A null field stays null: a wallet without a balance for a type has
    nothing to move.
    """
    types = list(columns)
    pivoted = deltas.where(F.col("type").isin(types)).groupBy("urn").pivot("type", types).agg(F.sum("delta"))
    per_urn = pivoted.select("urn", *[F.col(f"`{t}`").alias(f"_d{i}") for i, t in enumerate(types)])
    targets = party_wallet_seq(wallets)
    by_seq = per_urn.join(targets, "urn").drop("urn")
    joined = wallets.join(by_seq, wallets["seq"] == by_seq["_target"], "left")
    updates = {
        col: (F.col(col) + F.coalesce(F.col(f"_d{i}"), F.lit(0))).cast(MONEY)
        for i, col in enumerate(columns.values())
    }
    return joined.withColumns(updates).select(*wallets.columns)


def apply_balance_deltas(wallets: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add summed (urn, delta) changes to each party wallet's single balance."""
    per_urn = deltas.groupBy("urn").agg(F.sum("delta").alias("_delta"))
    targets = party_wallet_seq(wallets)
    by_seq = per_urn.join(targets, "urn").drop("urn")
    joined = wallets.join(by_seq, wallets["seq"] == by_seq["_target"], "left")
    return joined.withColumn(
        "balance", (F.col("balance") + F.coalesce(F.col("_delta"), F.lit(0))).cast(MONEY)
    ).select(*wallets.columns)


def _house_moves(rows: DataFrame, house: str) -> DataFrame:
    """Both sides of each move between a recipient and the house, for types with a balance; one within the house moves nothing."""
    sides = F.array(
        F.struct(F.col("recipient").alias("urn"), F.col("delta").alias("moved")),
        F.struct(F.lit(house).alias("urn"), (-F.col("delta")).alias("moved")),
    )
    between = rows.where(F.col("type").isin(list(config.BALANCE_COLUMNS)) & ~F.col("recipient").eqNullSafe(house))
    return between.select("seq", "type", F.inline(sides)).select("seq", "urn", "type", F.col("moved").alias("delta"))


def allocate_funds(
    ledger: DataFrame, wallets: DataFrame, requests: DataFrame, house: str = config.HOUSE, last_seq: int | None = None
) -> Upkeep:
    """Validate award requests, append accepted ones as 'Create' rows and move
    each value from the house wallet to the recipient.

    Checks in order: invalid_value (null or negative), invalid_type, no_wallet
    (recipient or house lacks the balance), duplicate_code (null, already in
    the ledger, or taken by a lower-seq request that passed the other checks).
    With `last_seq`, the ledger's largest seq, a table of the codes in use will
    do for `ledger`.
    """
    types = list(config.BALANCE_COLUMNS)
    req = attach_balance(requests, wallets, house)
    early = (
        F.when(F.col("value").isNull() | (F.col("value") < 0), F.lit("invalid_value"))
        .when(~F.coalesce(F.col("type").isin(types), F.lit(False)), F.lit("invalid_type"))
        .when(F.col("recipient_balance").isNull() | F.col("house_balance").isNull(), F.lit("no_wallet"))
    )
    held = codes_held(ledger, requests)
    flagged = req.withColumn("_early", early).join(held, F.col("txn_code") == F.col("_held"), "left")
    eligible = flagged.where(F.col("_early").isNull() & F.col("txn_code").isNotNull() & F.col("_held").isNull())
    winners = eligible.groupBy(F.col("txn_code").alias("_code")).agg(F.min("seq").alias("_first"))
    decided = flagged.join(winners, F.col("txn_code") == F.col("_code"), "left")
    status = F.coalesce(
        F.col("_early"),
        F.when(F.col("seq") == F.col("_first"), F.lit("accepted")).otherwise(F.lit("duplicate_code")),
    )
    # Statuses feed three outputs (statuses, new rows, balance changes):
    # decide once and cut the lineage there.
    full = decided.withColumn("status", status).drop("_early", "_held", "_code", "_first").checkpoint(eager=False)
    status_df = full.select("seq", "txn_code", "recipient", "type", "value", "status")

    accepted = full.where(F.col("status") == "accepted")
    new_rows = append_after(
        ledger if last_seq is None else last_seq,
        accepted.select(
            "seq",
            "txn_code",
            "date",
            "time",
            "sender",
            "recipient",
            "type",
            F.lit(config.CREATE).alias("txn_type"),
            "value",
            "currency",
            "delivery_method",
            F.lit(None).cast("string").alias("postcode"),
            F.lit(0).cast(MONEY).alias("admin_cost"),
        ),
    ).select(*LEDGER.fieldNames())
    moves = _house_moves(accepted.select("seq", "recipient", "type", F.col("value").alias("delta")), house)
    return Upkeep(
        status=status_df,
        tables={"wallets": apply_type_deltas(wallets, moves)},
        appended={"ledger": new_rows},
        moves=moves,
    )


def complete_award_forms(requests: DataFrame, ledger: DataFrame, entered: Column | None = None) -> DataFrame:
    """Award forms with the fields that staff left out: date and time of entry (now by default), currency and a new code.

    A new code is none that the ledger, a form or another new code has; should one
    clash, all are drawn again.
    """
    date, time = entry_stamp(entered)
    turn = 0
    while True:
        codes = requests.where(F.col("txn_code").isNull()).select(
            F.col("seq").alias("_form"), transaction_code(F.concat_ws("-", "seq", F.lit(turn))).alias("_code")
        )
        given = requests.select(F.col("txn_code").alias("_held")).where(F.col("_held").isNotNull())
        repeated = codes.groupBy(F.col("_code").alias("_held")).count().where("count > 1").select("_held")
        taken = codes_held(ledger, codes.select(F.col("_code").alias("txn_code"))).union(given).union(repeated)
        if codes.join(taken, F.col("_code") == F.col("_held"), "left_semi").isEmpty():
            break
        turn += 1
    filled = {"date": F.coalesce("date", date), "time": F.coalesce("time", time), "currency": F.coalesce("currency", F.lit(config.CURRENCY))}
    completed = requests.join(codes, F.col("seq") == F.col("_form"), "left").withColumns({"txn_code": F.coalesce("txn_code", "_code"), **filled})
    return completed.select(*requests.columns)


def match_kth(
    requests: DataFrame, rows: DataFrame, keys: Sequence[str], row_columns: Sequence[str]
) -> DataFrame:
    """Pair the k-th request of a key (by seq) with the k-th row of that key.

    Keys compare null-safely.  Both sides are numbered with running counts
    block by block, so a hot key is still spread over many tasks.  Rows
    are first cut to the keys some request names, in one pass over them.
    """
    keys = list(keys)
    wanted_names = [f"_want_key{i}" for i in range(len(keys))]
    row_names = [f"_row_key{i}" for i in range(len(keys))]
    wanted = requests.select(*[F.col(k).alias(w) for k, w in zip(keys, wanted_names)]).distinct()
    named = rows.join(wanted, null_safe_keys(rows, wanted, list(zip(keys, wanted_names))), "left_semi")
    # Numbering reads its rows twice.
    numbered_rows = row_number_by(named.select(*keys, *[c for c in row_columns if c not in keys]).checkpoint(), keys, ["seq"], out="_kth").select(
        *[F.col(k).alias(r) for k, r in zip(keys, row_names)],
        F.col("_kth").alias("_row_kth"),
        *[F.col(c).alias(f"removed_{c}") for c in row_columns],
    )
    numbered_reqs = row_number_by(requests, keys, ["seq"], out="_kth")
    cond = null_safe_keys(numbered_reqs, numbered_rows, list(zip(keys, row_names))) & (
        numbered_reqs["_kth"] == numbered_rows["_row_kth"]
    )
    return numbered_reqs.join(numbered_rows, cond, "left").drop(*row_names, "_row_kth", "_kth")


def reverse_allocations(
    ledger: DataFrame, wallets: DataFrame, reversals: DataFrame, house: str = config.HOUSE
) -> Upkeep:
    """Delete the awards that undo requests name and reverse their balance moves.

    The k-th request with a match key removes the k-th lowest-seq ledger row
    with that key; extra requests are 'no_match' and move nothing.
    """
    keys = ["recipient", "type", "sender", "currency", "date", "time"]
    matched = match_kth(reversals, ledger, keys, ["seq", "value"]).checkpoint(eager=False)
    status_df = matched.select(
        "seq",
        F.when(F.col("removed_seq").isNotNull(), F.lit("reversed")).otherwise(F.lit("no_match")).alias("status"),
        "removed_seq",
        F.col("removed_value").alias("value"),
    )
    removed = matched.where(F.col("removed_seq").isNotNull() & F.col("removed_value").isNotNull())
    moves = _house_moves(removed.select("seq", "recipient", "type", (-F.col("removed_value")).alias("delta")), house)
    gone = matched.where(F.col("removed_seq").isNotNull()).select(F.col("removed_seq").alias("_gone"), "date")
    next_ledger = ledger.join(gone, ledger["seq"] == gone["_gone"], "left_anti")
    return Upkeep(
        status=status_df,
        tables={"ledger": next_ledger, "wallets": apply_type_deltas(wallets, moves)},
        appended={},
        removed={"ledger": (gone.select(F.col("_gone").alias("seq"), "date"), "date")},
        moves=moves,
    )


_OPEN_FIELDS = [f for f in WALLETS.fieldNames() if f != "seq"]


def _funder_shaped() -> Column:
    return F.col("username").isNull() & F.col("balance").isNotNull()


def opening_rounds(requests: DataFrame) -> Iterator[DataFrame]:
    """Settle openings that clash with each other, round by round.

    Yields `requests` and then, per round, only those that the round before left
    undecided, with `_open` set where this round decides.  Each round is written
    once, so what is decided is never carried along.
    """
    yield requests
    while not (undecided := requests.where(F.col("_open").isNull())).isEmpty():
        first_urn = undecided.groupBy(F.col("urn").alias("_fu_urn")).agg(F.min("seq").alias("_fu"))
        named = undecided.where(F.col("username").isNotNull())
        first_name = named.groupBy(F.col("username").alias("_fn_name")).agg(F.min("seq").alias("_fn"))
        wins = (F.col("seq") == F.col("_fu")) & (F.col("username").isNull() | (F.col("seq") == F.col("_fn")))
        marked = (
            undecided.join(first_urn, F.col("urn") == F.col("_fu_urn"))
            .join(first_name, F.col("username") == F.col("_fn_name"), "left")
            .withColumn("_open", F.when(wins, F.lit(True)))
            .select(*requests.columns)
        )
        won = marked.where("_open")
        won_urns = won.select(F.col("urn").alias("_wu"))
        won_names = won.where(F.col("username").isNotNull()).select(F.col("username").alias("_wn"))
        clash = F.col("_wu").isNotNull() | F.col("_wn").isNotNull()
        requests = (
            marked.join(won_urns, F.col("urn") == F.col("_wu"), "left")
            .join(won_names, F.col("username") == F.col("_wn"), "left")
            .withColumn("_open", F.coalesce("_open", F.when(clash, F.lit(False))))
            .select(*requests.columns)
            .checkpoint()
        )
        yield requests


def open_wallets(wallets: DataFrame, wallet_requests: DataFrame) -> Upkeep:
    """Open client and store wallets, keeping URNs and usernames unique.

    Checks in order: invalid_urn, invalid_value (a negative opening balance),
    urn_exists, username_taken -- against existing wallets and earlier
    *opened* requests; a rejected request reserves nothing.  Requests that
    clash only with each other are settled in rounds: the lowest-seq
    undecided request on both its urn and its username is opened, and the
    undecided requests that clash with it are rejected.  Each round opens at
    least one request, and most batches need one or two rounds.  Why a request
    was rejected is decided last, when all opened ones are known.
    """
    opens = wallet_requests.where((F.col("action") == "open") & ~_funder_shaped())
    urns = wallets.select(F.col("urn").alias("_urn")).where(F.col("_urn").isNotNull()).distinct()
    names = wallets.select(F.col("username").alias("_name")).where(F.col("_name").isNotNull()).distinct()
    negative = F.lit(False)
    for c in ("electricity", "food", "cash", "misc"):
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    flagged = opens.join(urns, opens["urn"] == urns["_urn"], "left").join(names, opens["username"] == names["_name"], "left")
    invalid = F.when(F.col("urn").isNull(), F.lit("invalid_urn")).when(negative, F.lit("invalid_value"))
    barred = F.col("_invalid").isNotNull() | F.col("_urn").isNotNull() | F.col("_name").isNotNull()
    # _open: true or false once decided.
    flagged_once = (
        flagged.withColumn("_invalid", invalid)
        .select("seq", "urn", "username", "_invalid", F.col("_urn").isNotNull().alias("_held"), F.when(barred, F.lit(False)).alias("_open"))
        .checkpoint()
    )
    state = reduce(DataFrame.unionByName, [r.where(F.col("_open").isNotNull()) for r in opening_rounds(flagged_once)])

    opened_urns = state.where("_open").select(F.col("urn").alias("_opened_urn"), F.col("seq").alias("_opened_seq"))
    status = (
        F.when(F.col("_open"), F.lit("opened"))
        .when(F.col("_invalid").isNotNull(), F.col("_invalid"))
        .when(F.col("_held") | F.coalesce(F.col("_opened_seq") < F.col("seq"), F.lit(False)), F.lit("urn_exists"))
        .otherwise(F.lit("username_taken"))
    )
    status_df = state.join(opened_urns, F.col("urn") == F.col("_opened_urn"), "left").select(
        "seq", "urn", "username", status.alias("status")
    )
    opened = opens.join(state.where("_open").select("seq"), "seq", "left_semi")
    new_wallets = append_after(wallets, opened.select("seq", *_OPEN_FIELDS)).select(*WALLETS.fieldNames())
    return Upkeep(
        status=status_df,
        tables={"wallets": wallets.unionByName(new_wallets)},
        appended={"wallets": new_wallets},
    )


def open_funder_wallets(wallets: DataFrame, wallet_requests: DataFrame) -> Upkeep:
    """Open single-balance funder wallets with unique URNs.

    Checks in order: invalid_urn, invalid_value (negative balance), urn_exists
    (an existing wallet or a lower-seq opened request).
    """
    opens = wallet_requests.where((F.col("action") == "open") & _funder_shaped())
    urns = wallets.select(F.col("urn").alias("_urn")).where(F.col("_urn").isNotNull()).distinct()
    flagged = opens.join(urns, opens["urn"] == urns["_urn"], "left")
    static = (
        F.when(F.col("urn").isNull(), F.lit("invalid_urn"))
        .when(F.col("balance") < 0, F.lit("invalid_value"))
        .when(F.col("_urn").isNotNull(), F.lit("urn_exists"))
    )
    staged = flagged.withColumn("_static", static)
    firsts = staged.where(F.col("_static").isNull()).groupBy(F.col("urn").alias("_f_urn")).agg(F.min("seq").alias("_first"))
    decided = (
        staged.join(firsts, F.col("urn") == F.col("_f_urn"), "left")
        .withColumn(
            "status",
            F.coalesce(
                F.col("_static"),
                F.when(F.col("seq") == F.col("_first"), F.lit("opened")).otherwise(F.lit("urn_exists")),
            ),
        )
        .drop("_urn", "_static", "_f_urn", "_first")
        .checkpoint(eager=False)
    )
    opened = decided.where(F.col("status") == "opened").select(
        "seq", "urn", "date", "balance", "comments"
    )
    new_wallets = append_after(wallets, opened).select(
        *[
            F.col(f.name) if f.name in opened.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in WALLETS.fields
        ]
    )
    return Upkeep(
        status=decided.select("seq", "urn", "balance", "status"),
        tables={"wallets": wallets.unionByName(new_wallets)},
        appended={"wallets": new_wallets},
    )


def close_wallets(wallets: DataFrame, wallet_requests: DataFrame) -> Upkeep:
    """Close wallets by URN whatever their balance; the ledger is untouched."""
    closes = wallet_requests.where(F.col("action") == "close").select("seq", "urn")
    wanted = closes.select(F.col("urn").alias("_want")).where(F.col("_want").isNotNull()).distinct()
    named = wallets.join(wanted, wallets["urn"] == wanted["_want"], "left_semi")
    counts = named.groupBy(F.col("urn").alias("_c_urn")).agg(F.count(F.lit(1)).alias("_n"))
    joined = closes.join(counts, closes["urn"] == counts["_c_urn"], "left")
    removed = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    status_df = joined.select(
        "seq",
        "urn",
        removed.alias("removed"),
        F.when(removed > 0, F.lit("closed")).otherwise(F.lit("unknown_urn")).alias("status"),
    )
    next_wallets = wallets.join(wanted, wallets["urn"] == wanted["_want"], "left_anti")
    return Upkeep(status=status_df, tables={"wallets": next_wallets}, appended={})


def settle_wallets(wallets: DataFrame, settlements: DataFrame) -> Upkeep:
    """Subtract payments made to a party from one balance type of its wallet.

    Valid requests name a wallet with a non-null balance for an exact type
    and pay a non-null, non-negative amount; others are ignored.  The
    balance is reduced, not zeroed, and may go negative.
    """
    balances = type_balances(wallets).select(
        F.col("urn").alias("_b_urn"), F.col("type").alias("_b_type"), F.col("balance").alias("_old")
    )
    valid = settlements.join(
        balances, (settlements["urn"] == balances["_b_urn"]) & (settlements["type"] == balances["_b_type"])
    ).where(F.col("_old").isNotNull() & F.col("paid").isNotNull() & (F.col("paid") >= 0))
    grouped = valid.groupBy("urn", "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("_old").alias("old_balance"),
        F.sum("paid").cast(TOTAL).alias("paid_total"),
    )
    status_df = grouped.select(
        "urn", "type", "n", "old_balance", "paid_total", (F.col("old_balance") - F.col("paid_total")).cast(TOTAL).alias("new_balance")
    )
    deltas = grouped.select("urn", "type", (-F.col("paid_total")).alias("delta"))
    return Upkeep(
        status=status_df,
        tables={"wallets": apply_type_deltas(wallets, deltas)},
        appended={},
        moves=valid.select("seq", "urn", "type", (-F.col("paid")).alias("delta")),
    )


def record_donations(donations: DataFrame, wallets: DataFrame, requests: DataFrame) -> Upkeep:
    """Record donations and raise each funder's wallet balance.

    invalid_value for a null or negative value, no_wallet when the funder has
    no wallet or its balance is null; identical requests are all recorded.
    """
    records = requests.where(F.col("action") == "record")
    funders = party_wallets(wallets, ["balance"]).select(F.col("urn").alias("_fw"), F.col("balance").alias("_fb"))
    joined = records.join(funders, records["funded_by"] == funders["_fw"], "left")
    status = (
        F.when(F.col("value").isNull() | (F.col("value") < 0), F.lit("invalid_value"))
        .when(F.col("_fb").isNull(), F.lit("no_wallet"))
        .otherwise(F.lit("recorded"))
    )
    decided = joined.withColumn("status", status).drop("_fw", "_fb").checkpoint(eager=False)
    recorded = decided.where(F.col("status") == "recorded")
    new_rows = append_after(donations, recorded.select(*donations.columns)).select(*donations.columns)
    moves = recorded.select("seq", F.col("funded_by").alias("urn"), F.lit(SINGLE).alias("type"), F.col("value").alias("delta"))
    return Upkeep(
        status=decided.select("seq", "funded_by", "value", "status"),
        tables={"wallets": apply_balance_deltas(wallets, moves)},
        appended={"donations": new_rows},
        moves=moves,
    )


def reverse_donations(donations: DataFrame, wallets: DataFrame, requests: DataFrame) -> Upkeep:
    """Undo donations by exact match and lower the funder's balance by what was removed."""
    keys = ["date", "time", "funded_by", "value", "currency"]
    reverses = requests.where(F.col("action") == "reverse").select("seq", *keys)
    matched = match_kth(reverses, donations, keys, ["seq", "value"]).checkpoint(eager=False)
    status_df = matched.select(
        "seq",
        F.when(F.col("removed_seq").isNotNull(), F.lit("reversed")).otherwise(F.lit("no_match")).alias("status"),
        "removed_seq",
    )
    removed = matched.where(F.col("removed_seq").isNotNull() & F.col("removed_value").isNotNull())
    moves = removed.select("seq", F.col("funded_by").alias("urn"), F.lit(SINGLE).alias("type"), (-F.col("removed_value")).alias("delta"))
    gone = matched.where(F.col("removed_seq").isNotNull()).select(F.col("removed_seq").alias("_gone"), "date")
    next_donations = donations.join(gone, donations["seq"] == gone["_gone"], "left_anti")
    return Upkeep(
        status=status_df,
        tables={"donations": next_donations, "wallets": apply_balance_deltas(wallets, moves)},
        appended={},
        removed={"donations": (gone.select(F.col("_gone").alias("seq"), "date"), "date")},
        moves=moves,
    )


def add_vouchers(feed: DataFrame, requests: DataFrame, defaults: dict[str, str] = config.VOUCHER_DEFAULTS) -> Upkeep:
    """Append vouchers; a missing type, value or store takes its default.

    Duplicate codes are allowed.
    """
    adds = requests.where(F.col("action") == "add")
    filled = adds.select(
        "seq",
        *[
            F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in VOUCHER_FEED.fieldNames()
            if c != "seq"
        ],
    )
    new_rows = append_after(feed, filled).select(*VOUCHER_FEED.fieldNames())
    return Upkeep(status=new_rows, tables={}, appended={"voucher_feed": new_rows})


def remove_vouchers(feed: DataFrame, requests: DataFrame) -> Upkeep:
    """Remove one voucher per request: the k-th request for a code removes
    the k-th lowest-seq voucher with that code; null codes match nothing."""
    removes = requests.where(F.col("action") == "remove").select("seq", "voucher_code")
    matched = match_kth(
        removes.where(F.col("voucher_code").isNotNull()), feed.where(F.col("voucher_code").isNotNull()), ["voucher_code"], ["seq", "date_allocated"]
    ).checkpoint(eager=False)
    numbered = removes.join(matched.select("seq", "removed_seq"), "seq", "left")
    status_df = numbered.select(
        "seq",
        "voucher_code",
        F.when(F.col("removed_seq").isNotNull(), F.lit("removed")).otherwise(F.lit("no_match")).alias("status"),
        "removed_seq",
    )
    gone = matched.where(F.col("removed_seq").isNotNull()).select(F.col("removed_seq").alias("_gone"), F.col("removed_date_allocated").alias("date_allocated"))
    next_feed = feed.join(gone, feed["seq"] == gone["_gone"], "left_anti")
    return Upkeep(
        status=status_df,
        tables={"voucher_feed": next_feed},
        appended={},
        removed={"voucher_feed": (gone.select(F.col("_gone").alias("seq"), "date_allocated"), "date_allocated")},
    )


def wallet_movements(opening: DataFrame, moves: DataFrame) -> DataFrame:
    """Bank statement of all wallets: each change to a balance with the balance after it.

    `opening` holds the wallets before the first change; `moves` has step, seq,
    urn, type and delta, and counts in order of step, then seq.  Changes to a
    balance that its wallet lacks are left out.  The house takes part in every
    award, so totals are added up block by block.
    """
    fields = {label: column for column, label in config.WALLET_FIELDS.items()}
    held = type_balances(opening, fields).where(F.col("balance").isNotNull()).select("urn", F.col("type").alias("balance_type"), "balance")
    changes = moves.select("step", "seq", "urn", F.col("type").alias("balance_type"), F.col("delta").cast(MONEY).alias("amount"))
    found = changes.join(held, ["urn", "balance_type"])
    added_up = running_sum(found, "amount", ["step", "seq"], ["urn", "balance_type"], out="_moved")
    after = (F.col("balance") + F.col("_moved")).cast(TOTAL).alias("balance_after")
    return added_up.select("step", "seq", "urn", "balance_type", "amount", after)


def wallet_reconciliation(wallets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each party wallet's balance per type against the ledger's net flow for it."""
    balances = type_balances(wallets).where(F.col("balance").isNotNull())
    legs = F.array(
        F.struct(F.col("recipient").alias("_party"), F.col("value").alias("_v")),
        F.struct(F.col("sender").alias("_party"), (-F.col("value")).alias("_v")),
    )
    flows = (
        ledger.where(F.col("type").isin(list(config.BALANCE_COLUMNS)))
        .select("type", F.inline(legs))
        .where(F.col("_party").isNotNull())
        .groupBy("_party", F.col("type").alias("_type"))
        .agg(F.sum("_v").alias("_net"))
    )
    joined = balances.join(flows, (balances["urn"] == flows["_party"]) & (balances["type"] == flows["_type"]), "left")
    net = F.coalesce(F.col("_net"), F.lit(0)).cast(TOTAL)
    return joined.select(
        "urn",
        "type",
        F.col("balance").alias("wallet_balance"),
        net.alias("ledger_net"),
        (F.col("balance") - net).cast(TOTAL).alias("difference"),
    )
