"""Customer upsert: arriving raw customer rows merged into the clean customer table.

The keep-latest rule is a maximum under a total order (latest sign-up time, then the
smallest cleaned name, email and region), so it merges associatively: the stream keeps,
per customer id, the winning row in its state store, and each trigger upserts the
customers it changed into the target table, keyed by customer id. The result does not
depend on batch boundaries or arrival order, and merging a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import is_valid_email, normalize_email, parse_signup_ts
from ordersmith.plans.cleaning import CLEAN_CUSTOMER_COLUMNS, clean_name, clean_region
from ordersmith.streaming.changelog import latest_rows, run_available, upsert_writer


def _winner_key(ts, name, email, region):
    """A struct whose minimum is the keep-latest winner: nulls last, latest time first."""
    return F.struct(
        ts.isNull().alias("ts_missing"),
        (-F.unix_micros(ts)).alias("neg_ts"),
        name.isNull().alias("name_missing"),
        name.alias("name"),
        email.isNull().alias("email_missing"),
        email.alias("email"),
        region.isNull().alias("region_missing"),
        region.alias("region"),
        ts.alias("signup_ts"),
    )


def winners(raw_customers: DataFrame) -> DataFrame:
    """Per customer id, the keep-latest winner of ``raw_customers`` (batch or stream)."""
    key = _winner_key(
        parse_signup_ts("signup_date"), clean_name("name"), normalize_email("email"), clean_region("region")
    )
    return raw_customers.groupBy("customer_id").agg(F.min(key).alias("w"))


def to_clean_rows(w: DataFrame) -> DataFrame:
    return w.select(
        "customer_id",
        F.col("w.name").alias("name"),
        F.col("w.email").alias("email"),
        F.col("w.region").alias("region"),
        F.to_date("w.signup_ts").alias("signup_date"),
        is_valid_email(F.col("w.email")).alias("is_valid_email"),
    )


def run_customer_upsert(spark: SparkSession, raw_stream: DataFrame, target: str) -> None:
    """Merge all arrived raw customer rows into the target table at ``target``."""
    out = target.rstrip("/")
    upsert = upsert_writer(f"{out}/customers", ["customer_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(to_clean_rows(batch), batch_id)

    run_available(winners(raw_stream).writeStream.outputMode("update").foreachBatch(merge), f"{out}/_checkpoints/upsert")


def clean_customer_table(spark: SparkSession, target: str) -> DataFrame:
    """The target table: the current clean row of every customer id."""
    return latest_rows(spark, f"{target.rstrip('/')}/customers", ["customer_id"]).select(*CLEAN_CUSTOMER_COLUMNS)
