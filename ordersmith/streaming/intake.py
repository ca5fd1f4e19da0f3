"""Continuous order intake: clean rows as they arrive; amounts are imputed later by the
batch, because a product's median depends on all of its orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersmith.plans.cleaning import clean_orders_without_imputation, keyless_orders
from ordersmith.streaming.changelog import appended_rows, run_available


def run_order_intake(spark: SparkSession, raw_stream: DataFrame, out_dir: str) -> None:
    """Process all arrived raw orders: clean rows go to ``<out_dir>/orders``, rows with
    neither id to ``<out_dir>/quarantine``. Late rows are kept; repeats are kept. Progress
    is checkpointed in ``<out_dir>/_checkpoints`` so a rerun resumes without loss or
    duplicates."""
    out = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean_orders_without_imputation(batch).write.mode("overwrite").parquet(f"{out}/orders/epoch={batch_id}")
            keyless_orders(batch).write.mode("overwrite").parquet(f"{out}/quarantine/epoch={batch_id}")
        finally:
            batch.unpersist()

    run_available(raw_stream.writeStream.foreachBatch(write), f"{out}/_checkpoints/intake")


def intake_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean rows written by :func:`run_order_intake` so far."""
    return appended_rows(spark, f"{out_dir.rstrip('/')}/orders")


def intake_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyless rows quarantined by :func:`run_order_intake` so far."""
    return appended_rows(spark, f"{out_dir.rstrip('/')}/quarantine")
