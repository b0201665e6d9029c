"""Jobs whose output is not fixed by a query: checked by the laws they keep."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from aidledger.plans import reports


def test_client_statements_end_at_each_clients_total(spark, sf_small):
    rows = reports.client_statements_export(spark, sf_small)
    last = Window.partitionBy("recipient").orderBy(F.col("date").desc(), F.col("seq").desc())
    closing = rows.withColumn("_r", F.row_number().over(last)).where("_r = 1").select("recipient", "cumulative_total")
    sums = rows.groupBy("recipient").agg(F.sum("amount").alias("total"))
    mismatched = closing.join(sums, "recipient").where(F.col("cumulative_total") != F.col("total"))
    assert rows.count() > 0
    assert mismatched.count() == 0
    assert rows.where(F.col("recipient").isin("Papdale", "RGU", "Charis", "Unknown", "HOUSE")).count() == 0


def test_dashboard_refresh_rebuilds_every_chart(spark, sf_small):
    summary = {r.chart: r.rows for r in reports.public_dashboard_refresh(spark, sf_small).collect()}
    assert set(summary) >= {
        "store_spend",
        "funding",
        "monthly_box_stats",
        "spend_by_delivery",
        "spend_by_recipient_type",
        "funding_by_funder",
        "spend_by_month_type",
        "monthly_outliers",
        "scatter_points",
        "funding_vs_awards",
    }
    assert summary["spend_by_delivery"] == reports.spend_by(spark, sf_small).count()
    assert summary["monthly_box_stats"] == reports.monthly_box_stats(spark, sf_small).count()
    assert summary["funding_vs_awards"] == reports.funding_vs_awards(spark, sf_small).count()
    assert summary["store_spend"] == reports.store_spend(spark, sf_small).count()
