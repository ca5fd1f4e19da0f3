"""Streaming sources: raw tables landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordersmith.sources.raw import CUSTOMER_SCHEMA, ORDER_SCHEMA, bind_columns


def read_landing(spark: SparkSession, landing: str, schema: StructType, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``landing`` (sub-folders included) in arrival order,
    at most ``files_per_trigger`` files per micro-batch (all that have arrived by default),
    bound by column name with null tokens as null."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return bind_columns(reader.parquet(landing), schema, table)


def read_order_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw order feed as a stream."""
    return read_landing(spark, landing, ORDER_SCHEMA, "raw_orders", files_per_trigger)


def read_customer_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw customer register as a stream."""
    return read_landing(spark, landing, CUSTOMER_SCHEMA, "raw_customers", files_per_trigger)
