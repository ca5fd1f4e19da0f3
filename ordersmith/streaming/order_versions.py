"""Order upsert: the arriving order feed merged into a table of current orders.

A feed sends an order again when it is corrected. The table keeps one row per order id, the
version received last. Each micro-batch is reduced to its newest version per order before it
is merged; since the rule is a total order, batch boundaries and arrival order don't matter and
a correction that arrives before the row it corrects still wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.plans.cleaning import CLEAN_ORDER_COLUMNS, current_orders, newest_version_first
from ordersmith.streaming.changelog import FOLD_EVERY, appended_rows, latest_rows, run_available, upsert_writer


def run_order_upsert(spark: SparkSession, raw_stream: DataFrame, target: str, fold_every: int = FOLD_EVERY) -> None:
    """Merge all arrived raw orders into the table at ``target``. Rows without an order id can't
    be merged; they are kept as delivered in a table of their own."""
    out = target.rstrip("/")
    merge = upsert_writer(f"{out}/orders", ["order_id"], newest_version_first(), fold_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge(current_orders(batch), batch_id)
            batch.where("order_id is null").write.mode("overwrite").parquet(f"{out}/without_id/epoch={batch_id}")
        finally:
            batch.unpersist()

    run_available(raw_stream.writeStream.foreachBatch(write), f"{out}/_checkpoints/order_upsert")


def current_order_table(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every order merged so far."""
    rows = latest_rows(spark, f"{target.rstrip('/')}/orders", ["order_id"], newest_version_first())
    return rows.select(*CLEAN_ORDER_COLUMNS, F.col("received_at").cast("timestamp").alias("received_at"))


def orders_without_id(spark: SparkSession, target: str) -> DataFrame:
    """The arrived rows that could not be merged."""
    return appended_rows(spark, f"{target.rstrip('/')}/without_id")
