"""Fixed parties, alias lists and feed constants of the aid-fund ledger.

Every operator takes these as arguments; the values here are only defaults.
"""

from __future__ import annotations

# The charity's own wallet; allocations are debited from it.
HOUSE = "HOUSE"

# Stores whose accounts the admin statements and the unknown-store audit cover.
ACCOUNT_STORES = ("Papdale", "RGU")

# Stores that the public charts and the client-award view treat as shops.
CHART_STORES = ("Papdale", "Charis")

# Recipients that count as store spend in the public charts ("Unknown" included).
SPEND_RECIPIENTS = ("Papdale", "Charis", "Unknown")

# Funders whose ledger outflows form the funding-shaped view.
OUTFLOW_FUNDERS = ("OICNew", "Foodbank", "OICemergency")

# Funders offered by the funding statement.
STATEMENT_FUNDERS = ("OICNew", "Foodbank", "CharisOIC", "FuelBank")

# Parties with a long history, whose totals per date are kept beside the ledger.
TOTALLED_PARTIES = (HOUSE, "Papdale", "RGU", "Charis", "OICNew", "Foodbank", "OICemergency", "CharisOIC", "FuelBank")

# Voucher types and the wallet column that holds each balance.
BALANCE_COLUMNS = {"Electricity": "electricity", "Food": "food", "Cash": "cash"}

# Every balance field of a wallet, with the label used in long form.
WALLET_FIELDS = {
    "electricity": "Electricity",
    "food": "Food",
    "cash": "Cash",
    "misc": "Misc",
    "balance": "Balance",
}

# Misspellings of the Papdale store that the audits fold into "Papdale".
PAPDALE_ALIASES = (
    "papadale",
    "Papadale",
    "Papdale Store",
    "Papdale Stores",
    "Papdale store",
    "Papdale stores",
    "papdale Store",
    "papdale Stores",
    "papdale store",
    "papdale stores",
)

# Delivery-method spellings and their cleaned form.
DELIVERY_ALIASES = {
    "email": "E-mail",
    "Email": "E-mail",
    "SMS": "Text",
    "sms": "Text",
    "Email - In Person": "In Person",
}

# Funder spellings and their cleaned form.
FUNDER_ALIASES = {"OICCharis": "OIC Charis", "OICOICCharis": "OIC Charis"}

# First word of a provider product name and the voucher type it stands for.
PRODUCT_TYPES = {
    "Tesco": "Food",
    "Paypoint": "Electricity",
    "PayPoint": "Electricity",
    "Post": "Electricity",
}

# First words of provider statement lines that are not client payments.
NON_PAYMENT_WORDS = ("Starting", "Shop", "End")

# Provider statement word for a top-up of the charity's account.
TOP_UP_WORD = "Shop"

# Feed-specific party names.
PROVIDER_STORE = "Charis"
PROVIDER_FUNDER = "CharisOIC"
REFERRAL_FUNDER = "FuelBank"
VOUCHER_DELIVERY = "SMS"
REFERRAL_TYPE = "Electricity"

# Defaults for vouchers added without a type, value or store.
VOUCHER_DEFAULTS = {"type": "Electricity", "value": "0", "store": "papale"}

# Suffix that marks the client-to-store leg of a feed voucher.
SPEND_LEG_SUFFIX = "_1"

# seq blocks that keep feed-derived rows unique and ordered:
# voucher award legs keep the feed seq, the other legs are offset by a block.
SEQ_BLOCK = 10**15
VOUCHER_AWARD_BLOCK = 0
VOUCHER_SPEND_BLOCK = 1
PROVIDER_AWARD_BLOCK = 2
PROVIDER_SPEND_BLOCK = 3
REFERRAL_BLOCK = 4

# Default report ranges (inclusive).
REPORT_START = "2020-01-01"
REPORT_END = "2025-01-01"
ACCOUNT_END = "2025-12-31"

# Transaction type written for new awards.
CREATE = "Create"

# Currency of awards entered without one.
CURRENCY = "GBP"
