"""Small builders for literal test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordersmith.sources.raw import CUSTOMER_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA, bind_columns

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def raw_orders(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (order_id, customer_id, product, amount, order_date, status); received_at is filled in."""
    full = [(*r, T0 + dt.timedelta(minutes=i)) for i, r in enumerate(rows)]
    return bind_columns(spark.createDataFrame(full, ORDER_SCHEMA), ORDER_SCHEMA, "raw_orders")


def raw_customers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (customer_id, name, email, region, signup_date); received_at is filled in."""
    full = [(*r, T0 + dt.timedelta(minutes=i)) for i, r in enumerate(rows)]
    return bind_columns(spark.createDataFrame(full, CUSTOMER_SCHEMA), CUSTOMER_SCHEMA, "raw_customers")


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PRODUCT_SCHEMA)


def values(df: DataFrame, col: str) -> list:
    return [r[0] for r in df.select(col).collect()]
