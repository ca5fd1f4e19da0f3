"""Data-quality profiles as tables: null counts per column and named metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts_table(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``table_name, column_name, null_count, row_count``, from one
    aggregation pass over ``df``."""
    columns = list(columns or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', `__null_{i}`" for i, c in enumerate(columns))
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)"),
        F.col("__rows").alias("row_count"),
    ).select("table_name", "column_name", F.col("null_count").cast("long"), F.col("row_count").cast("long"))


def metrics_table(source: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Aggregate ``metrics`` (name to aggregate expression) in one pass over ``source`` and
    return them as ``(metric, value)`` rows."""
    names = list(metrics)
    agg = source.agg(*[metrics[n].cast("long").alias(f"__m_{i}") for i, n in enumerate(names)])
    pairs = ", ".join(f"'{n}', `__m_{i}`" for i, n in enumerate(names))
    return agg.select(F.expr(f"stack({len(names)}, {pairs}) as (metric, value)"))
