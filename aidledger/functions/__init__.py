"""Column expressions: parsing, money rules and alias cleanup."""

from aidledger.functions.scalars import (
    admin_cost,
    after_first_space,
    block_seq,
    days_between,
    entry_stamp,
    first_word,
    format_day_first,
    format_month_first,
    normalise_delivery,
    normalise_funder,
    normalise_product_type,
    normalise_store,
    parse_amount,
    parse_feed_date,
    product_delivery,
    replace_values,
    spend_leg_code,
    transaction_code,
    whole_pounds,
)

__all__ = [
    "admin_cost",
    "after_first_space",
    "block_seq",
    "days_between",
    "entry_stamp",
    "first_word",
    "format_day_first",
    "format_month_first",
    "normalise_delivery",
    "normalise_funder",
    "normalise_product_type",
    "normalise_store",
    "parse_amount",
    "parse_feed_date",
    "product_delivery",
    "replace_values",
    "spend_leg_code",
    "transaction_code",
    "whole_pounds",
]
