"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LEDGER = _struct(
    ("seq", T.LongType()),
    ("txn_code", T.StringType()),
    ("date", T.DateType()),
    ("time", T.StringType()),
    ("sender", T.StringType()),
    ("recipient", T.StringType()),
    ("type", T.StringType()),
    ("txn_type", T.StringType()),
    ("value", MONEY),
    ("currency", T.StringType()),
    ("delivery_method", T.StringType()),
    ("postcode", T.StringType()),
    ("admin_cost", MONEY),
)

# The ten columns that every admin report shows (no txn_type or currency).
REPORT_COLUMNS = (
    "txn_code",
    "date",
    "time",
    "sender",
    "recipient",
    "type",
    "value",
    "delivery_method",
    "postcode",
    "admin_cost",
)

# Ledger legs built from the feeds carry no txn_type or currency.
FEED_LEDGER_COLUMNS = ("seq",) + REPORT_COLUMNS

WALLETS = _struct(
    ("seq", T.LongType()),
    ("urn", T.StringType()),
    ("username", T.StringType()),
    ("date", T.DateType()),
    ("electricity", MONEY),
    ("food", MONEY),
    ("cash", MONEY),
    ("misc", MONEY),
    ("balance", MONEY),
    ("comments", T.StringType()),
)

DONATIONS = _struct(
    ("seq", T.LongType()),
    ("date", T.DateType()),
    ("time", T.StringType()),
    ("funded_by", T.StringType()),
    ("value", MONEY),
    ("currency", T.StringType()),
    ("comments", T.StringType()),
)

FUNDING = _struct(
    ("seq", T.LongType()),
    ("date", T.DateType()),
    ("value", MONEY),
    ("funded_by", T.StringType()),
)

VOUCHER_FEED = _struct(
    ("seq", T.LongType()),
    *[
        (c, T.StringType())
        for c in (
            "voucher_code",
            "date_allocated",
            "date_collected",
            "funded_by",
            "store",
            "type",
            "urn",
            "value",
        )
    ],
)

PROVIDER_FEED = _struct(
    ("seq", T.LongType()),
    *[
        (c, T.StringType())
        for c in (
            "payment_id",
            "payment_date",
            "product_name",
            "cost",
            "credit",
            "admin_fee",
            "vat",
            "urn",
            "postcode",
        )
    ],
)

REFERRAL_FEED = _struct(
    ("seq", T.LongType()),
    *[
        (c, T.StringType())
        for c in (
            "reference_number",
            "date_submitted",
            "award_value",
            "delivery_method",
            "urn",
            "postcode",
        )
    ],
)

ALLOCATION_REQUESTS = _struct(
    ("seq", T.LongType()),
    ("txn_code", T.StringType()),
    ("date", T.DateType()),
    ("time", T.StringType()),
    ("sender", T.StringType()),
    ("recipient", T.StringType()),
    ("type", T.StringType()),
    ("value", MONEY),
    ("currency", T.StringType()),
    ("delivery_method", T.StringType()),
)

REVERSAL_REQUESTS = _struct(
    ("seq", T.LongType()),
    ("recipient", T.StringType()),
    ("type", T.StringType()),
    ("sender", T.StringType()),
    ("currency", T.StringType()),
    ("date", T.DateType()),
    ("time", T.StringType()),
)

WALLET_REQUESTS = _struct(
    ("seq", T.LongType()),
    ("action", T.StringType()),
    *[(f.name, f.dataType) for f in WALLETS.fields if f.name != "seq"],
)

SETTLEMENT_REQUESTS = _struct(
    ("seq", T.LongType()),
    ("urn", T.StringType()),
    ("type", T.StringType()),
    ("paid", MONEY),
)

DONATION_REQUESTS = _struct(
    ("seq", T.LongType()),
    ("action", T.StringType()),
    *[(f.name, f.dataType) for f in DONATIONS.fields if f.name != "seq"],
)

VOUCHER_REQUESTS = _struct(
    ("seq", T.LongType()),
    ("action", T.StringType()),
    *[(f.name, f.dataType) for f in VOUCHER_FEED.fields if f.name != "seq"],
)

# Sums of ledger rows by role and party (or kind of transaction), date and block of arrivals.
STATEMENT_TOTALS = _struct(
    ("role", T.StringType()),
    ("party", T.StringType()),
    ("date", T.DateType()),
    ("seq", T.LongType()),
    ("pounds", T.LongType()),
    ("pence", TOTAL),
)

# Totals per recipient as of a batch of a stream.
RECIPIENT_TOTALS = _struct(
    ("recipient", T.StringType()),
    ("n_rows", T.LongType()),
    ("number_issued", T.LongType()),
    ("total_value", T.LongType()),
    ("batch_id", T.LongType()),
)

# Transaction codes in use, by a hash of the code.
LEDGER_CODES = _struct(("txn_code", T.StringType()), ("bucket", T.IntegerType()))

ALLOCATION_STATUS = _struct(
    ("seq", T.LongType()),
    ("txn_code", T.StringType()),
    ("recipient", T.StringType()),
    ("type", T.StringType()),
    ("value", MONEY),
    ("status", T.StringType()),
)

TABLES = {
    "ledger": LEDGER,
    "wallets": WALLETS,
    "donations": DONATIONS,
    "voucher_feed": VOUCHER_FEED,
    "provider_feed": PROVIDER_FEED,
    "referral_feed": REFERRAL_FEED,
    "allocation_requests": ALLOCATION_REQUESTS,
    "reversal_requests": REVERSAL_REQUESTS,
    "wallet_requests": WALLET_REQUESTS,
    "settlement_requests": SETTLEMENT_REQUESTS,
    "donation_requests": DONATION_REQUESTS,
    "voucher_requests": VOUCHER_REQUESTS,
    "statement_totals": STATEMENT_TOTALS,
    "recipient_totals": RECIPIENT_TOTALS,
    "ledger_codes": LEDGER_CODES,
    "allocation_status": ALLOCATION_STATUS,
}

# Source field names of exports that still carry the application's labels.
# Keys are raw names, values are our column names.
RAW_NAMES = {
    "ledger": {
        "Transaction Code": "txn_code",
        "Date": "date",
        "Time": "time",
        "Sender": "sender",
        "Recipient": "recipient",
        "Type": "type",
        "Transaction Type": "txn_type",
        "Value": "value",
        "Type of Value": "currency",
        "Delivery Method": "delivery_method",
        "Postcode": "postcode",
        "Admin Cost": "admin_cost",
    },
    "wallets": {
        "URN": "urn",
        "Username": "username",
        "Date": "date",
        "Electricity": "electricity",
        "Electrity": "electricity",
        "Food": "food",
        "Cash": "cash",
        "Misc": "misc",
        "Balance": "balance",
        "Comments": "comments",
    },
    "donations": {
        "Date": "date",
        "Time": "time",
        "Funded By": "funded_by",
        "Value": "value",
        "Type of Value": "currency",
        "Comments": "comments",
    },
    "voucher_feed": {
        "Voucher Code": "voucher_code",
        "Date Allocated": "date_allocated",
        "Date Collected": "date_collected",
        "Funded By": "funded_by",
        "Store": "store",
        "Type": "type",
        "URN": "urn",
        "Value": "value",
    },
    "provider_feed": {
        "Payment Id": "payment_id",
        "Payment Date": "payment_date",
        "Product Name": "product_name",
        "Cost": "cost",
        "Credit": "credit",
        "Admin Fee": "admin_fee",
        "VAT": "vat",
        "URN": "urn",
        "Deliver To Postcode": "postcode",
    },
    "referral_feed": {
        "Unique Reference Number": "reference_number",
        "Date Form Submitted": "date_submitted",
        "Award Value": "award_value",
        "How is the client receiving their code": "delivery_method",
        "URN": "urn",
        "Postcode": "postcode",
    },
}


def stream_schema(table: str) -> T.StructType:
    """Declared columns plus the raw labels, each with the type of the column it feeds.

    Labels that differ from a column only in letter case need no field of their own.
    """
    schema = TABLES[table]
    known = {name.lower() for name in schema.fieldNames()}
    raw = [T.StructField(n, schema[column].dataType) for n, column in RAW_NAMES.get(table, {}).items() if n.lower() not in known]
    return T.StructType([*schema.fields, *raw])
