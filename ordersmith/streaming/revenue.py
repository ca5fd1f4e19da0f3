"""Completed revenue per order month, kept current while orders stream in.

Revenue needs imputed amounts, and a product's median depends on every order of that
product, including ones that arrive later. So the stream keeps compact running counts in
its state store, keyed by (product, amount, month, completed): the medians, the known
revenue and the number of orders waiting for a median all follow from them. The current
monthly revenue is computed from the latest counts with the latest medians, so a late
order updates its month and any month whose imputed amounts its product's median moves.
No watermark is used, since no order may be dropped; the state grows with distinct
(product, amount, month) values, not with orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions.money import money_sum
from ordersmith.plans.cleaning import clean_orders_without_imputation
from ordersmith.streaming.changelog import latest_rows, run_available, upsert_writer

STATE_KEYS = ["product", "amount", "order_year_month", "is_completed"]


def run_revenue_state(spark: SparkSession, raw_stream: DataFrame, out_dir: str) -> None:
    """Maintain the running counts; each trigger upserts the keys it changed."""
    out = out_dir.rstrip("/")
    orders = clean_orders_without_imputation(raw_stream)
    counts = orders.groupBy(
        "product", "amount", "order_year_month", (F.col("status") == F.lit("completed")).alias("is_completed")
    ).agg(F.count(F.lit(1)).alias("n"))
    run_available(
        counts.writeStream.outputMode("update").foreachBatch(upsert_writer(f"{out}/revenue_state", STATE_KEYS)),
        f"{out}/_checkpoints/revenue_state",
    )


def monthly_revenue_from_counts(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly completed revenue from running counts: each completed dated order counts
    once per catalog row listing its product (once when none does), with a missing
    amount filled by its product's current median."""
    medians = (
        counts.where(F.col("product").isNotNull() & F.col("amount").isNotNull())
        .groupBy("product")
        .agg(F.percentile(F.col("amount"), F.lit(0.5), F.col("n")).alias("median_amount"))
    )
    listings = (
        products.groupBy(F.col("product_name").alias("product")).agg(F.count(F.lit(1)).alias("listings"))
    )
    done = counts.where(F.col("is_completed") & F.col("order_year_month").isNotNull())
    valued = (
        done.join(medians, "product", "left")
        .join(listings, "product", "left")
        .select(
            "order_year_month",
            F.coalesce("amount", "median_amount").alias("value"),
            (F.col("n") * F.coalesce("listings", F.lit(1))).alias("weight"),
        )
    )
    return (
        valued.groupBy("order_year_month")
        .agg(money_sum(F.col("value") * F.col("weight")).alias("total_revenue"))
        .orderBy("order_year_month")
    )


def monthly_revenue(spark: SparkSession, out_dir: str, products: DataFrame) -> DataFrame:
    """Current monthly revenue from the latest running counts."""
    counts = latest_rows(spark, f"{out_dir.rstrip('/')}/revenue_state", STATE_KEYS)
    return monthly_revenue_from_counts(counts, products)
