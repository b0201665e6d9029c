"""Stored totals of the ledger, from which statements take their offsets.

A running total needs to know what came before each date.  Instead of adding
that up from the rows every time, sums per role, party, date and block of arrivals are kept
beside the ledger.  New rows only add their own sums, and rows taken out subtract
theirs, so the ledger is never read again for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger import config
from aidledger.functions import whole_pounds
from aidledger.operators.ordering import BLOCK
from aidledger.schemas import STATEMENT_TOTALS, TOTAL

# Transactions that statements select by kind, whoever the parties are.
KINDS = ("type", "txn_type")


def statement_totals(ledger: DataFrame, parties: Sequence[str] = config.TOTALLED_PARTIES) -> DataFrame:
    """Sums of dated rows with a value, for what each party received and sent and for each kind of transaction.

    Only `parties` are covered: stores, funders and the house have a long
    history each, while clients have few rows, whose totals would be no shorter.
    """
    roles = F.array(*[F.struct(F.lit(c).alias("role"), F.col(c).alias("party")) for c in ("recipient", "sender", *KINDS)])
    rows = ledger.where(F.col("value").isNotNull() & F.col("date").isNotNull()).select("date", "seq", "value", F.inline(roles))
    kept = rows.where(F.col("party").isNotNull() & (F.col("role").isin(*KINDS) | F.col("party").isin(list(parties))))
    summed = kept.groupBy("role", "party", "date", (F.floor(F.col("seq") / BLOCK) * BLOCK).alias("seq")).agg(
        F.sum(whole_pounds("value")).alias("pounds"), F.sum("value").cast(TOTAL).alias("pence")
    )
    return summed.select(*[F.col(f.name).cast(f.dataType) for f in STATEMENT_TOTALS.fields])


def taken_out(totals: DataFrame) -> DataFrame:
    """The same totals for rows that leave the ledger."""
    return totals.withColumns({"pounds": -F.col("pounds"), "pence": (-F.col("pence")).cast(TOTAL)})


def covers(role: str, parties: Sequence[str]) -> bool:
    return role in KINDS or set(parties) <= set(config.TOTALLED_PARTIES)


def summary_rows(totals: DataFrame, role: str, parties: Sequence[str], party_as: str, amount: Column, amount_as: str) -> DataFrame:
    """Totals of some parties in the shape of ledger rows, as `running_sum` takes them."""
    rows = totals.where((F.col("role") == role) & F.col("party").isin(list(parties)))
    return rows.select(F.col("party").alias(party_as), "date", "seq", amount.alias(amount_as))
