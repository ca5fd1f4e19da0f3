"""Find the types of the columns of a table of text, such as a CSV file without a schema.

A column's type follows from all of its values, in one pass: how many are null, whole numbers, numbers
and truth values. These counts can be added up in any order, so partitioning changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.amounts import PLAIN_NUMBER
from ordersmith.functions.text import NULL_TOKENS, null_tokens_to_null, strip

TRUE, FALSE = ("True", "TRUE", "true"), ("False", "FALSE", "false")


def _whole(text: Column) -> Column:
    """Digits with an optional sign as a long; null for anything else or more than 64 bits."""
    return F.when(strip(text).rlike("^[+-]?[0-9]+$"), strip(text).try_cast("long"))


def _number(text: Column) -> Column:
    """A number written as amounts are, or an infinite one."""
    plain = strip(text)
    sign = F.when(plain.startswith("-"), -1.0).otherwise(1.0)
    return F.when(plain.rlike(PLAIN_NUMBER), plain.try_cast("double")).when(plain.rlike("(?i)^[+-]?inf(inity)?$"), sign * float("inf"))


def _truth(text: Column) -> Column:
    return F.when(text.isin(*TRUE), True).when(text.isin(*FALSE), False)


def column_types(text: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """``column_name``, ``column_type``, ``null_cells`` and ``text_cells`` of every column of ``text``, a table of
    strings, with those equal to one of ``tokens`` as null.

    BIGINT, DOUBLE or BOOLEAN if all values are such, else STRING, also without any value. ``text_cells``
    counts the values that are no numbers."""
    cells = F.explode(F.array(*(F.struct(F.lit(i).alias("place"), null_tokens_to_null(F.col(f"`{c}`"), tokens).alias("x")) for i, c in enumerate(text.columns))))
    counts = text.select(cells.alias("c")).groupBy("c.place").agg(
        F.count_if(F.col("c.x").isNull()).alias("null_cells"),
        F.count("c.x").alias("values"),
        F.count(_whole(F.col("c.x"))).alias("whole"),
        F.count(_number(F.col("c.x"))).alias("numbers"),
        F.count(_truth(F.col("c.x"))).alias("truths"),
    )
    # A table without rows has columns too.
    named = text.sparkSession.createDataFrame(list(enumerate(text.columns)), "place int, column_name string")
    counts = named.join(counts, "place", "left").fillna(0)
    all_are = lambda kind: (F.col("values") > 0) & (F.col(kind) == F.col("values"))
    kind = F.when(all_are("whole"), "BIGINT").when(all_are("numbers"), "DOUBLE").when(all_are("truths"), "BOOLEAN").otherwise("STRING")
    return counts.select("column_name", kind.alias("column_type"), "null_cells", (F.col("values") - F.col("numbers")).alias("text_cells"))


def with_types(text: DataFrame, types: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """``text`` with the ``types`` that ``column_types`` found; null tokens are null."""
    chosen = {r["column_name"]: r["column_type"] for r in types.collect()}
    read = {"BIGINT": _whole, "DOUBLE": _number, "BOOLEAN": _truth, "STRING": lambda c: c}
    return text.select(*(read[chosen[c]](null_tokens_to_null(F.col(f"`{c}`"), tokens)).alias(c) for c in text.columns))
