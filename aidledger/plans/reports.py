"""Read-only jobs over the stored tables: statements, audits, chart tables,
lookups and feed harmonisation.

Every job takes the session and the folder that holds the tables
(`<base>/<name>.parquet`) and returns a lazy DataFrame.  Jobs whose purpose
includes a report file also write it, to a fresh run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger import config
from aidledger.operators import analytics, audits, feeds, lookups, publication, reconciliation, statements
from aidledger.operators import wallets as upkeep_ops
from aidledger.plans.outputs import Run
from aidledger.sources import Tables


def _funding(t: Tables) -> DataFrame:
    return feeds.all_funding(t.voucher_feed(), t.provider_feed(), t.referral_feed())


def _spend(t: Tables) -> DataFrame:
    return analytics.store_spend(t.ledger())


# Statements ---------------------------------------------------------------


def store_account(spark: SparkSession, base: str) -> DataFrame:
    """Each store's signed account in whole pounds with a running total,
    written as a CSV report ordered by store, date, seq and direction."""
    run = Run(spark, "store_account")
    t = Tables(spark, base)
    account = run.table(statements.store_account(t.ledger(), totals=t.statement_totals()), "account")
    run.csv(account, "store_account", ["store", "date", "seq", "direction"])
    return account


def store_movements(spark: SparkSession, base: str) -> DataFrame:
    """Every receipt (+) and send (-) of the listed stores, exact pence, no date filter."""
    return statements.signed_store_movements(Tables(spark, base).ledger())


def final_total(spark: SparkSession, base: str) -> DataFrame:
    """Closing figure and row count of each store account."""
    return statements.final_total(statements.account_entries(Tables(spark, base).ledger()))


def all_transactions_report(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction dated within the default range, exported as CSV."""
    run = Run(spark, "all_transactions_report")
    report = run.table(statements.all_transactions_report(Tables(spark, base).ledger()), "report")
    run.csv(report, "all_transactions", ["date", "seq"])
    return report


def voucher_type_statement(spark: SparkSession, base: str) -> DataFrame:
    """Food transactions in range with one running total, exported as CSV."""
    run = Run(spark, "voucher_type_statement")
    t = Tables(spark, base)
    report = run.table(statements.voucher_type_statement(t.ledger(), totals=t.statement_totals()), "statement")
    run.csv(report, "voucher_type_statement", ["date", "seq"])
    return report


def transaction_type_statement(spark: SparkSession, base: str) -> DataFrame:
    """Spend and refund transactions in range with one running total, exported as CSV."""
    run = Run(spark, "transaction_type_statement")
    t = Tables(spark, base)
    report = run.table(statements.transaction_type_statement(t.ledger(), totals=t.statement_totals()), "statement")
    run.csv(report, "transaction_type_statement", ["date", "seq"])
    return report


def funder_statements(spark: SparkSession, base: str) -> DataFrame:
    """Each funder's sent transactions in the report range, with a running
    total in whole pounds per funder (the sender statement for every funder
    at once)."""
    t = Tables(spark, base)
    return statements.sender_statements(t.ledger(), totals=t.statement_totals())


def funding_statement(spark: SparkSession, base: str) -> DataFrame:
    """Funding from the default funders in range with one running total."""
    return statements.funding_statement(_funding(Tables(spark, base)))


def store_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Papdale's receipts after name cleanup and code dedupe, with a running total."""
    return statements.store_receipts(Tables(spark, base).ledger())


def ledger_view(spark: SparkSession, base: str) -> DataFrame:
    """The ledger's ten report columns, every row."""
    return statements.ledger_view(Tables(spark, base).ledger())


def client_statements_export(spark: SparkSession, base: str) -> DataFrame:
    """Every client's statement with a running total, exported as CSV.

    The export is one CSV dataset ordered by (recipient, date, seq): each
    client's statement is a contiguous, ordered run of rows, and its part
    files split the clients into ranges of similar size, so a very active
    client is spread over several tasks.  A file per client would mean one
    small file per client, which does not hold at millions of clients; use
    `aidledger.sources.export_csv_per_key` for that layout on small data.
    """
    run = Run(spark, "client_statements_export")
    rows = run.table(statements.client_statements(Tables(spark, base).ledger()), "statements")
    run.csv(rows, "client_statements", ["recipient", "date", "seq"])
    return rows


def _party_statement(spark: SparkSession, job: str, rows: DataFrame) -> DataFrame:
    run = Run(spark, job)
    written = run.table(rows, "statement")
    run.csv(written, "statement", ["date", "seq"])
    run.report({"final_total": written.agg(F.coalesce(F.sum("amount"), F.lit(0))).first()[0]})
    return written


def recipient_statement(
    spark: SparkSession,
    base: str,
    recipient: str = "Papdale",
    start: str = config.REPORT_START,
    end: str = config.REPORT_END,
    in_pounds: bool = True,
) -> DataFrame:
    """One party's received transactions with a running total, also written as CSV."""
    t = Tables(spark, base)
    rows = statements.recipient_statement(t.ledger(), recipient, start, end, in_pounds, t.statement_totals())
    return _party_statement(spark, "recipient_statement", rows)


def sender_statement(
    spark: SparkSession,
    base: str,
    sender: str = "OICNew",
    start: str = config.REPORT_START,
    end: str = config.REPORT_END,
    in_pounds: bool = True,
) -> DataFrame:
    """One party's sent transactions with a running total, also written as CSV."""
    t = Tables(spark, base)
    rows = statements.sender_statement(t.ledger(), sender, start, end, in_pounds, t.statement_totals())
    return _party_statement(spark, "sender_statement", rows)


# Audits -------------------------------------------------------------------


def date_positions(spark: SparkSession, base: str) -> DataFrame:
    """The dates behind the repeat-client, duplicate-code and sender lists, one row per date.

    Unlike the lists, no row grows with a party's history.  Each list is also
    written as CSV, highest count first.
    """
    run = Run(spark, "date_positions")
    rows = run.table(audits.ranked_dates(Tables(spark, base).ledger()), "dates")
    lists = [r[0] for r in rows.select("list").distinct().collect()]
    run.csvs({name: (rows.where(F.col("list") == name), ["rank", "item", "position"]) for name in lists})
    return rows


def donation_balance_check(spark: SparkSession, base: str) -> DataFrame:
    """Each funder wallet's balance against its donations minus what it sent."""
    t = Tables(spark, base)
    return audits.donation_balance_check(t.wallets(), t.donations(), t.ledger())


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Dates and amounts in the feeds that are missing or cannot be read.

    The rows they stand in are written whole to a quarantine table per feed.
    """
    t = Tables(spark, base)
    run = Run(spark, "feed_rejects")
    tables = {name: t.table(name) for name in ("voucher_feed", "provider_feed", "referral_feed")}
    rejects = run.table(feeds.feed_rejects(**tables), "rejects")
    faulty = {
        f"{name}_quarantine": rows.join(rejects.where(F.col("feed") == name).select("seq").distinct(), "seq", "left_semi")
        for name, rows in tables.items()
    }
    run.tables(faulty)
    return rejects


def repeat_clients(spark: SparkSession, base: str) -> DataFrame:
    """Parties issued at least `min_count` coded transactions."""
    return audits.repeat_clients(Tables(spark, base).ledger())


def duplicate_codes(spark: SparkSession, base: str) -> DataFrame:
    """Non-null codes used on at least `min_count` rows, with their dates (day first)."""
    return audits.duplicate_codes(Tables(spark, base).ledger())


def missing_dates(spark: SparkSession, base: str) -> DataFrame:
    """Undated rows, before any cleanup or dedupe."""
    return audits.missing_dates(Tables(spark, base).ledger())


def unknown_stores(spark: SparkSession, base: str) -> DataFrame:
    """Spend rows whose recipient is still not a known store after name cleanup."""
    return audits.unknown_stores(Tables(spark, base).ledger())


def total_spend(spark: SparkSession, base: str) -> DataFrame:
    """Sum of values plus sum of admin costs over the deduplicated ledger."""
    return audits.total_spend(Tables(spark, base).ledger())


def total_income(spark: SparkSession, base: str) -> DataFrame:
    """Funding received in whole pounds, truncated per row."""
    return audits.total_income(_funding(Tables(spark, base)))


def net_balance(spark: SparkSession, base: str) -> DataFrame:
    """Income minus spend, rounded half-to-even to pence; one row."""
    t = Tables(spark, base)
    return audits.net_balance(audits.total_income(_funding(t)), audits.total_spend(t.ledger()))


def issue_counts(spark: SparkSession, base: str) -> DataFrame:
    """Coded transactions per recipient, for recipients with at least `min_count`."""
    return audits.issue_counts(Tables(spark, base).ledger())


def recipient_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total value per recipient, truncated to whole pounds after summing."""
    return audits.recipient_totals(Tables(spark, base).ledger())


def date_lists(spark: SparkSession, base: str) -> DataFrame:
    """For each non-null `key`, its row count and dates in seq order."""
    return audits.date_lists(Tables(spark, base).ledger(), "sender")


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values per column in first-seen order, null counted as a value."""
    return audits.distinct_values(Tables(spark, base).ledger())


def dedupe_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The lowest-seq row per code; all null codes count as one code."""
    return audits.dedupe_transactions(Tables(spark, base).ledger())


def normalise_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Fold store, funder and delivery spellings with the fixed alias lists."""
    return audits.normalise_ledger(Tables(spark, base).ledger())


def party_flows(spark: SparkSession, base: str) -> DataFrame:
    """Per party: count and exact value received and sent, net, first and last date."""
    return audits.party_flows(Tables(spark, base).ledger())


def used_before_allocated(spark: SparkSession, base: str) -> DataFrame:
    """Vouchers recorded as collected before they were allocated."""
    return audits.used_before_allocated(Tables(spark, base).voucher_feed())


def wallet_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each party wallet's balance per type against the ledger's net flow for it."""
    t = Tables(spark, base)
    return upkeep_ops.wallet_reconciliation(t.wallets(), t.ledger())


def staff_audit_report(spark: SparkSession, base: str) -> DataFrame:
    """The staff audit page as one job.

    Runs every ledger audit, writes each as CSV (and the store receipts
    statement), and returns one row of counts and totals.
    """
    t = Tables(spark, base)
    run = Run(spark, "staff_audit_report")
    ledger = t.ledger()
    tables = {
        "repeat_clients": (audits.repeat_clients(ledger), ["recipient"]),
        "duplicate_codes": (audits.duplicate_codes(ledger), ["txn_code"]),
        "missing_dates": (audits.missing_dates(ledger), ["seq"]),
        "unknown_stores": (audits.unknown_stores(ledger), ["seq"]),
        "papdale_receipts": (statements.store_receipts(ledger), ["date", "seq"]),
    }
    counts = run.tables({name: df for name, (df, _) in tables.items()})
    run.csvs({name: (counts[name], order if name == "papdale_receipts" else ()) for name, (_, order) in tables.items()})
    totals = run.table(audits.net_balance(audits.total_income(_funding(t)), audits.total_spend(ledger)), "totals")
    return totals.select(
        *[df.agg(F.count(F.lit(1))).scalar().alias(name) for name, df in counts.items()],
        "total_spend",
        "total_income",
        "net_balance",
    )


# Chart tables -------------------------------------------------------------


def store_spend(spark: SparkSession, base: str) -> DataFrame:
    """The public spend view: rows received by a store or `Unknown`."""
    return _spend(Tables(spark, base))


def client_awards(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose recipient is not a store; null and `Unknown` recipients stay."""
    return analytics.client_awards(Tables(spark, base).ledger())


def funder_outflows(spark: SparkSession, base: str) -> DataFrame:
    """Rows sent by a funder, in the funding table's shape."""
    return analytics.funder_outflows(Tables(spark, base).ledger())


def spend_by(spark: SparkSession, base: str) -> DataFrame:
    """Bar heights: total value by one column (null is its own bar)."""
    return analytics.spend_by(_spend(Tables(spark, base)), "delivery_method")


def spend_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Grouped bars: total value by `x`, split by `colour` (which may equal `x`)."""
    return analytics.spend_by_group(_spend(Tables(spark, base)), "recipient", "type")


def funding_by(spark: SparkSession, base: str) -> DataFrame:
    """Total funding by funder (aliases not merged) or by date."""
    return analytics.funding_by(_funding(Tables(spark, base)), "funded_by")


def spend_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Total value by month of year (years pooled), split by `colour`."""
    return analytics.spend_by_month(_spend(Tables(spark, base)), "type")


def monthly_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles and whiskers of single spend values per month of year."""
    return analytics.monthly_box_stats(_spend(Tables(spark, base)))


def monthly_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Spend rows beyond 1.5 IQR of their month's quartiles (the box plot's points)."""
    return analytics.monthly_outliers(_spend(Tables(spark, base)))


def scatter_points(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (x, y) points with the number of rows at each."""
    return analytics.scatter_points(_spend(Tables(spark, base)), "date", "value")


def cumulative_funding(spark: SparkSession, base: str) -> DataFrame:
    """Funding received to date."""
    return analytics.cumulative_funding(_funding(Tables(spark, base)))


def cumulative_awards(spark: SparkSession, base: str) -> DataFrame:
    """Awards made to date, over client awards."""
    return analytics.cumulative_awards(Tables(spark, base).ledger())


def funding_vs_awards(spark: SparkSession, base: str) -> DataFrame:
    """Both curves in one table; each series accumulates only its own rows."""
    t = Tables(spark, base)
    return analytics.funding_vs_awards(_funding(t), t.ledger())


def tagged_flows(spark: SparkSession, base: str) -> DataFrame:
    """Award and funding movements as labelled (date, whole-pound value) rows."""
    t = Tables(spark, base)
    return analytics.tagged_flows(t.ledger(), _funding(t))


def cumulative_outflows(spark: SparkSession, base: str) -> DataFrame:
    """Money sent out by funders to date: one end-of-day point per date over
    the funders' ledger outflows, in whole pounds truncated per row."""
    return analytics.daily_cumulative(analytics.funder_outflows(Tables(spark, base).ledger()))


def spend_by_month_recipient(spark: SparkSession, base: str) -> DataFrame:
    """Store spend by month of the year, split by recipient (years pooled)."""
    return analytics.spend_by_month(_spend(Tables(spark, base)), "recipient")


def spend_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Bar-chart table: total store spend by voucher type (null type its own bar)."""
    return analytics.spend_by(_spend(Tables(spark, base)), "type")


def funding_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Bar-chart table: total funding received per date (undated rows their own bar)."""
    return analytics.funding_by(_funding(Tables(spark, base)), "date")


def spend_by_month_year(spark: SparkSession, base: str) -> DataFrame:
    """Store spend by month of the year, split by calendar year."""
    spend = _spend(Tables(spark, base)).withColumn("year", F.year("date").cast("int"))
    return analytics.spend_by_month(spend, "year")


def approx_monthly_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of spend values per calendar month."""
    return analytics.approx_monthly_quantiles(_spend(Tables(spark, base)))


def approx_distinct_recipients(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct award recipients per calendar month (HyperLogLog++)."""
    return analytics.approx_distinct_recipients(Tables(spark, base).ledger())


def public_dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild every public chart table from the ledger and feeds in one run.

    The spend view is written once and every chart reads it back, so the
    ledger is scanned once for all the spend charts.  Returns one row per
    chart table: its name, row count and path.
    """
    t = Tables(spark, base)
    run = Run(spark, "public_dashboard_refresh")
    base_tables = run.tables({"store_spend": analytics.store_spend(t.ledger()), "funding": _funding(t)})
    spend, funding = base_tables["store_spend"], base_tables["funding"]
    ledger = t.ledger()
    stats = run.table(analytics.monthly_box_stats(spend), "monthly_box_stats")
    charts = {
        "spend_by_delivery": analytics.spend_by(spend, "delivery_method"),
        "spend_by_type": analytics.spend_by(spend, "type"),
        "spend_by_recipient_type": analytics.spend_by_group(spend, "recipient", "type"),
        "funding_by_funder": analytics.funding_by(funding, "funded_by"),
        "funding_by_date": analytics.funding_by(funding, "date"),
        "spend_by_month_type": analytics.spend_by_month(spend, "type"),
        "monthly_outliers": analytics.monthly_outliers(spend, stats),
        "scatter_points": analytics.scatter_points(spend, "date", "value"),
        "funding_vs_awards": analytics.funding_vs_awards(funding, ledger),
    }
    written = {"store_spend": spend, "funding": funding, "monthly_box_stats": stats}
    written.update(run.tables(charts))
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("chart"), "rows", F.lit(run.path(name)).alias("path"))
        for name, df in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Feeds --------------------------------------------------------------------


def voucher_funding(spark: SparkSession, base: str) -> DataFrame:
    """One funding row per voucher, on its allocation date."""
    return feeds.voucher_funding(Tables(spark, base).voucher_feed())


def provider_payments(spark: SparkSession, base: str) -> DataFrame:
    """Client payments of the provider statement, typed."""
    return feeds.provider_payments(Tables(spark, base).provider_feed())


def provider_funding(spark: SparkSession, base: str) -> DataFrame:
    """Provider top-ups ('Shop' lines) as funding from the provider's funder."""
    return feeds.provider_funding(Tables(spark, base).provider_feed())


def referral_funding(spark: SparkSession, base: str) -> DataFrame:
    """One funding row per fuel-bank referral."""
    return feeds.referral_funding(Tables(spark, base).referral_feed())


def all_funding(spark: SparkSession, base: str) -> DataFrame:
    """Voucher, top-up and (optionally) referral funding rows, all kept."""
    return _funding(Tables(spark, base))


def voucher_to_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Two legs per voucher, both on the allocation date: funder -> client (feed seq) and client -> store (code + '_1')."""
    return feeds.voucher_to_ledger(Tables(spark, base).voucher_feed())


def provider_to_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Two legs per provider payment: funder -> client and client -> provider store."""
    return feeds.provider_to_ledger(feeds.provider_payments(Tables(spark, base).provider_feed()))


def referral_to_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The award leg of each referral: fuel bank -> client, electricity."""
    return feeds.referral_to_ledger(Tables(spark, base).referral_feed())


def own_funded_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Voucher legs plus provider legs."""
    t = Tables(spark, base)
    return feeds.own_funded_ledger(t.voucher_feed(), t.provider_feed())


def outer_merge_funding(spark: SparkSession, base: str) -> DataFrame:
    """Stack (date, value, funded_by) rows the way chained full outer merges do."""
    t = Tables(spark, base)
    trip = ["date", "value", "funded_by"]
    return feeds.outer_merge_funding(
        feeds.voucher_funding(t.voucher_feed()).select(*trip),
        feeds.provider_funding(t.provider_feed()).select(*trip),
        feeds.referral_funding(t.referral_feed()).select(*trip),
    )


def harmonise_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Historic load: conform the three feeds into one ledger and one funding
    table, write both once, and record row counts per feed and output."""
    t = Tables(spark, base)
    run = Run(spark, "harmonise_feeds")
    vouchers, provider, referrals = t.voucher_feed(), t.provider_feed(), t.referral_feed()
    ledger = run.table(feeds.harmonised_ledger(vouchers, provider, referrals), "ledger")
    funding = run.table(feeds.all_funding(vouchers, provider, referrals), "funding")
    counts = {
        "voucher_feed": vouchers.count(),
        "provider_feed": provider.count(),
        "provider_payments": feeds.provider_payments(provider).count(),
        "referral_feed": referrals.count(),
        "ledger": ledger.count(),
        "funding": funding.count(),
    }
    run.report(counts)
    return ledger


def historic_store_account(spark: SparkSession, base: str) -> DataFrame:
    """Papdale's and Charis's accounts over the harmonised historic feeds."""
    t = Tables(spark, base)
    legs = feeds.harmonised_ledger(t.voucher_feed(), t.provider_feed(), t.referral_feed())
    return statements.store_account(legs, stores=("Papdale", "Charis")).drop("txn_type")


def _feed_rows(t: Tables) -> DataFrame:
    return feeds.harmonised_ledger(t.voucher_feed(), t.provider_feed(), t.referral_feed())


def full_history_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The live ledger and all feed entries that it lacks, written as one table for every report."""
    t = Tables(spark, base)
    return Run(spark, "full_history_ledger").table(reconciliation.full_history_ledger(t.ledger(), _feed_rows(t)), "ledger")


def reconcile_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Every feed entry beside the ledger row imported from it, with what differs."""
    t = Tables(spark, base)
    return reconciliation.reconcile_feeds(t.ledger(), _feed_rows(t))


def trace_awards(spark: SparkSession, base: str) -> DataFrame:
    """Awarded money followed to where clients spent it, and what is still unspent."""
    return reconciliation.trace_awards(Tables(spark, base).ledger())


def funder_report(spark: SparkSession, base: str) -> DataFrame:
    """The monthly report to each funder, also written as CSV by funder and month."""
    t = Tables(spark, base)
    run = Run(spark, "funder_report")
    report = run.table(publication.funder_report(t.donations(), t.ledger()), "report")
    run.csv(report, "funder_report", ["funder", "month"])
    return report


def public_spend_release(spark: SparkSession, base: str) -> DataFrame:
    """Store spend that is safe to share as open data, also written as CSV."""
    run = Run(spark, "public_spend_release")
    release = run.table(publication.public_spend_release(Tables(spark, base).ledger()), "release")
    run.csv(release, "public_spend_release", ["month", "recipient", "type", "area"])
    return release


# Lookups ------------------------------------------------------------------


def transactions_on_day(spark: SparkSession, base: str) -> DataFrame:
    """For each undo request, what its client sent and received on its date."""
    t = Tables(spark, base)
    return lookups.transactions_on_day(t.table("reversal_requests"), t.ledger())


def find_allocation(spark: SparkSession, base: str) -> DataFrame:
    """For each undo request, the lowest-seq ledger row equal on `keys` (null equals null)."""
    t = Tables(spark, base)
    return lookups.find_allocation(t.table("reversal_requests"), t.ledger())


def find_wallets(spark: SparkSession, base: str) -> DataFrame:
    """Every wallets row whose urn some request names (each row once)."""
    t = Tables(spark, base)
    return lookups.find_wallets(t.table("settlement_requests"), t.wallets())


def find_vouchers(spark: SparkSession, base: str) -> DataFrame:
    """The lowest-seq voucher for each code named by a removal request."""
    t = Tables(spark, base)
    return lookups.find_vouchers(t.table("voucher_requests"), t.voucher_feed())


def donations_on_day(spark: SparkSession, base: str) -> DataFrame:
    """For each reversal request, every donation of its funder on its date."""
    t = Tables(spark, base)
    return lookups.donations_on_day(t.table("donation_requests"), t.donations())


def donation_history(spark: SparkSession, base: str) -> DataFrame:
    """A funder's donations, newest first (undated last), with their position."""
    return lookups.donation_history(Tables(spark, base).donations(), "Foodbank")


def unused_codes(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose code is null or not yet in the ledger."""
    t = Tables(spark, base)
    return lookups.unused_codes(t.table("allocation_requests"), t.ledger())


def attach_balance(spark: SparkSession, base: str) -> DataFrame:
    """Each request's recipient and house balance for the requested type."""
    t = Tables(spark, base)
    joined = lookups.attach_balance(t.table("allocation_requests"), t.wallets())
    return joined.select("seq", "recipient", "type", "recipient_balance", "house_balance", "has_wallet")


def wallet_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each opening request's urn or username is already taken by a wallet."""
    t = Tables(spark, base)
    return lookups.wallet_conflicts(t.table("wallet_requests"), t.wallets())


def wallet_balances(spark: SparkSession, base: str) -> DataFrame:
    """Long form: one row per wallets row and balance field that holds a value."""
    return lookups.wallet_balances(Tables(spark, base).wallets())
