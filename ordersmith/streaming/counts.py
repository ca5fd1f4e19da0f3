"""Running order counts per normalized status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.plans.cleaning import clean_orders_without_imputation
from ordersmith.streaming.changelog import latest_rows, run_available, upsert_writer


def run_status_counts(spark: SparkSession, raw_stream: DataFrame, out_dir: str) -> None:
    """Keep a count of clean orders per status in the streaming state store; each trigger
    upserts the statuses it changed. Late rows count; no watermark drops them."""
    out = out_dir.rstrip("/")
    counts = clean_orders_without_imputation(raw_stream).groupBy("status").agg(F.count(F.lit(1)).alias("num_orders"))
    run_available(
        counts.writeStream.outputMode("update").foreachBatch(upsert_writer(f"{out}/status_counts", ["status"])),
        f"{out}/_checkpoints/status_counts",
    )


def status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count per status."""
    return latest_rows(spark, f"{out_dir.rstrip('/')}/status_counts", ["status"]).select("status", "num_orders")
