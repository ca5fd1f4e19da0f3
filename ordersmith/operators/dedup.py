"""Keep one whole row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row under ``order`` (give it a total order for determinism).

    ``row_number() == 1`` over a key window is planned with a partial group limit on the map
    side, so a key holding many rows sends at most one row per input partition through the
    shuffle."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__keep_latest_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
