"""Exact left joins that keep null keys from piling onto one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD_PREFIX = "\u0000unmatched:"


def left_join_exact(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    spread_nulls: bool = True,
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key``; a null key never matches.

    All rows with a null key would hash to one shuffle partition. With ``spread_nulls`` they
    get a private key derived from their own values instead (deterministic, so a retried
    task reproduces it), and the join keeps the SQL rule that a null key never matches.
    Hot non-null keys are split by adaptive skew-join handling."""
    if left_key == right_key:
        right = right.withColumnRenamed(right_key, "__right_key")
        right_key_col = "__right_key"
    else:
        right_key_col = right_key
    if spread_nulls:
        spread = F.coalesce(
            F.col(left_key),
            F.concat(F.lit(_SPREAD_PREFIX), F.xxhash64(*[F.col(c) for c in left.columns]).cast("string")),
        )
        left = left.withColumn("__left_key", spread)
        cond = (left["__left_key"] == right[right_key_col]) & left[left_key].isNotNull()
    else:
        cond = left[left_key] == right[right_key_col]
    out = left.join(right, cond, "left")
    drop = ["__left_key"] if spread_nulls else []
    if left_key == right_key:
        drop.append("__right_key")
    return out.drop(*drop)
