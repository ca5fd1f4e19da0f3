"""Exact and approximate grouped quantiles, and median imputation.

The exact median first counts each (group, value) pair, which spreads a hot group over the
whole cluster. It then counts the values in ranges, finds the range that holds the middle and looks at
the values of that range alone, so no task holds all distinct values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Ranges for each factor e of a value: neighbouring ranges differ by less than one percent.
RANGES = 128
NO_RANGE = -(1 << 30)
#: Parts into which the rows of one group are split when they are joined with its median.
SPREAD = 16


def _range(value: Column) -> Column:
    """Number of the range that holds ``value``; larger values never have smaller numbers. NaN, which
    Spark sorts last, has the largest, and null a range of its own."""
    size = F.least(F.log1p(F.abs(value)), F.lit(1000.0)) * RANGES
    number = F.when(F.isnan(value), 1 << 30).otherwise(F.floor(F.signum(value) * size)).cast("int")
    return F.coalesce(number, F.lit(NO_RANGE))


def exact_group_median(
    df: DataFrame,
    group: str,
    value: str,
    median_col: str = "median",
    count_col: str = "values",
) -> DataFrame:
    """One row per non-null ``group``: the exact median of its non-null ``value``s (an even
    count averages the two middle values; null when it has none) and their count."""
    pairs = df.where(F.col(group).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    counted = pairs.groupBy("g", "v").agg(F.count("*").alias("n")).withColumn("r", _range(F.col("v")))
    # The range of null values counts nothing.
    ranges = counted.groupBy("g", "r").agg(F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)).alias("n"))
    below = Window.partitionBy("g").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "g", "r", "n", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("below"), F.sum("n").over(Window.partitionBy("g")).alias("total")
    )
    # The middle places, counted from 0; they are one if the total is odd.
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    holds = lambda place: (F.col("below") <= place) & (place < F.col("below") + F.col("n"))
    middle = ranges.where(holds(low) | holds(high) | ((F.col("total") == 0) & (F.col("r") == NO_RANGE))).drop("n")
    values = middle.join(counted, ["g", "r"])
    before = Window.partitionBy("g", "r").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("below", F.col("below") + F.coalesce(F.sum("n").over(before), F.lit(0)))
    at = lambda place: F.max(F.when(holds(place), F.col("v")))
    return values.groupBy(F.col("g").alias(group)).agg((at(low) * 0.5 + at(high) * 0.5).alias(median_col), F.max("total").alias(count_col))


def impute_group_median(
    df: DataFrame,
    group: str,
    value: str,
    parsed_col: str | None = None,
    flag_col: str | None = None,
) -> DataFrame:
    """Fill null ``value``s with the exact median of their ``group``.

    Only rows that need a fill (null value, non-null group) are joined to the medians; all
    other rows pass through without a shuffle. The rows to fill of one group are dealt over
    ``SPREAD`` join keys, each with a copy of the median, so a group with most of them burdens no
    single task. A null group, or a group without values, keeps null. ``parsed_col`` keeps the value
    before filling; ``flag_col`` marks filled rows."""
    med, part = "__group_median", "__part"
    medians = exact_group_median(df, group, value, median_col=med).where(F.col(med).isNotNull())
    medians = medians.select(group, med, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias(part))
    needs = F.col(value).isNull() & F.col(group).isNotNull()
    passed = df.where(~needs).withColumn(med, F.lit(None).cast("double"))
    dealt = df.where(needs).withColumn(part, F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD)).cast("int"))
    filled = dealt.join(medians, on=[group, part], how="left").drop(part)
    both = passed.unionByName(filled)
    cols = []
    for c in df.columns:
        if c == value:
            if parsed_col:
                cols.append(F.col(value).alias(parsed_col))
            cols.append(F.coalesce(F.col(value), F.col(med)).alias(value))
        else:
            cols.append(F.col(c))
    if flag_col:
        cols.append((F.col(value).isNull() & F.col(med).isNotNull()).alias(flag_col))
    return both.select(*cols)


def approx_group_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
    count_col: str | None = "values",
) -> DataFrame:
    """Per group, approximate quantiles of the non-null values from a mergeable sketch
    (rank error at most ``1/accuracy`` of the count), plus the exact count of values."""
    q = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    aggs = [q.alias("__q")]
    if count_col:
        aggs.append(F.count(F.col(value)).alias(count_col))
    out = df.where(F.col(group).isNotNull()).groupBy(group).agg(*aggs)
    cols = [F.col(group)]
    if count_col:
        cols.append(F.col(count_col))
    cols += [F.col("__q").getItem(i).alias(n) for i, n in enumerate(names)]
    return out.select(*cols)
