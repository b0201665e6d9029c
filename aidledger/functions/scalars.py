"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and are safe under ANSI mode: malformed input becomes null, never an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidledger import config
from aidledger.schemas import MONEY

ColumnOrName = Column | str

# Day/month/four-digit-year text, with or without zero padding.
_FEED_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_date(c: ColumnOrName) -> Column:
    """Parse `d/M/yyyy` text (padding optional) to a date; anything else is null.

    Impossible dates such as 31/02/2023 and two-digit years give null.
    """
    c = _col(c)
    return F.when(c.rlike(_FEED_DATE), F.try_to_date(c, "d/M/yyyy"))


def parse_amount(c: ColumnOrName) -> Column:
    """Text amount to money; surrounding spaces are ignored, anything else is null."""
    return F.trim(_col(c)).try_cast(MONEY)


def whole_pounds(c: ColumnOrName, sign: int = 1) -> Column:
    """Truncate money toward zero to whole pounds (20.75 -> 20, -5.50 -> -5)."""
    pounds = _col(c).cast("long")
    return pounds if sign == 1 else pounds * F.lit(sign)


def format_day_first(c: ColumnOrName) -> Column:
    """Date as dd/MM/yyyy text."""
    return F.date_format(_col(c), "dd/MM/yyyy")


def format_month_first(c: ColumnOrName) -> Column:
    """Date as MM/dd/yyyy text."""
    return F.date_format(_col(c), "MM/dd/yyyy")


def replace_values(c: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Map whole, exact values through `aliases`; other values pass unchanged."""
    c = _col(c)
    out = None
    for target in dict.fromkeys(aliases.values()):
        sources = [k for k, v in aliases.items() if v == target]
        cond = c.isin(sources)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return c if out is None else out.otherwise(c)


def normalise_delivery(c: ColumnOrName, aliases: Mapping[str, str] = config.DELIVERY_ALIASES) -> Column:
    """Clean delivery-method spellings (email -> E-mail, sms -> Text, ...)."""
    return replace_values(c, aliases)


def normalise_store(c: ColumnOrName, aliases: Sequence[str] = config.PAPDALE_ALIASES, store: str = "Papdale") -> Column:
    """Fold known misspellings of a store into its name."""
    return replace_values(c, {a: store for a in aliases})


def normalise_funder(c: ColumnOrName, aliases: Mapping[str, str] = config.FUNDER_ALIASES) -> Column:
    """Fold funder aliases into one name."""
    return replace_values(c, aliases)


def normalise_product_type(c: ColumnOrName, aliases: Mapping[str, str] = config.PRODUCT_TYPES) -> Column:
    """Map a provider product word to the voucher type it stands for."""
    return replace_values(c, aliases)


def first_word(c: ColumnOrName) -> Column:
    """Text up to the first space (the whole text if there is none)."""
    return F.substring_index(_col(c), " ", 1)


def after_first_space(c: ColumnOrName) -> Column:
    """Text after the first space; null when there is no space."""
    c = _col(c)
    pos = F.instr(c, " ")
    return F.when(pos > 0, F.substring(c, pos + 1, 1 << 30))


def product_delivery(name: ColumnOrName) -> Column:
    """Delivery word of a provider product name.

    The last whitespace-separated word after the first word, with '[', ']'
    and quote characters removed ("Tesco Voucher ['Email']" -> "Email").
    A one-word name has none.
    """
    rest = after_first_space(name)
    last = F.regexp_extract(rest, r"(\S+)\s*$", 1)
    return F.nullif(F.translate(last, "[]'", ""), F.lit(""))


def spend_leg_code(c: ColumnOrName, suffix: str = config.SPEND_LEG_SUFFIX) -> Column:
    """Code of the client-to-store leg of a feed voucher; null stays null."""
    return F.concat(_col(c), F.lit(suffix))


def admin_cost(fee: ColumnOrName, vat: ColumnOrName) -> Column:
    """Provider admin cost: parsed fee plus parsed VAT, null if either is missing."""
    return (parse_amount(fee) + parse_amount(vat)).cast(MONEY)


def block_seq(seq: ColumnOrName, block: int) -> Column:
    """seq of a feed-derived row: block * 10^15 + the feed row's seq."""
    return (F.lit(block * config.SEQ_BLOCK) + _col(seq)).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed whole days from `start` to `end`."""
    return F.datediff(_col(end), _col(start))


def transaction_code(key: ColumnOrName | None = None) -> Column:
    """16 letters and digits.

    With a key the code is derived from it, so retrying a request gives the
    same code; without one it is random.
    """
    source = F.uuid() if key is None else _col(key).cast("string")
    return F.substring(F.translate(F.base64(F.unhex(F.sha2(source, 256))), "+/=", ""), 1, 16)


def entry_stamp(as_of: ColumnOrName | None = None) -> tuple[Column, Column]:
    """Default (date, HH:mm time) for a new record, from `as_of` or now."""
    ts = F.current_timestamp() if as_of is None else _col(as_of)
    return F.to_date(ts), F.date_format(ts, "HH:mm")
