"""Assign records to shards by weighted rendezvous hashing of a stable key.

Every shard draws a pseudo-random number for the key and the shard with the best draw takes
the record. A draw depends on the key and that shard alone, so adding a shard moves only the
records that the new shard wins, and removing one moves only its own. A shard of weight two
wins twice as many keys as a shard of weight one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots are counted in this many pieces of each shard, so no task numbers a whole shard.
PIECES = 4096


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; shard ``i`` has weight ``weights[i]``.

    A null key is a key like any other, so all null keys share a shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")

    def draw(i: int, weight: float) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 12) + 0.5) / 2.0**52
        return F.struct((-F.log(uniform) / weight).alias("wait"), F.lit(i).alias("shard"))

    return F.array_min(F.array(*(draw(i, w) for i, w in enumerate(weights))))["shard"]


def with_slots(placed: DataFrame, key: str, order: Sequence[str] = ()) -> DataFrame:
    """``placed`` with ``slot``, counting each ``shard`` from 0 without gaps.

    Rows are ordered by ``order`` among rows of an equal key; rows equal in both are
    interchangeable. Only ``shard`` and ``key`` are read to count the pieces."""
    piece = F.pmod(F.xxhash64(F.col(key), F.lit("piece")), F.lit(PIECES)).cast("int")
    placed = placed.withColumn("_piece", piece)
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "_piece")
        .count()
        .select("shard", "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("shard", "_piece").orderBy(key, *order)
    return (
        placed.withColumn("_row", F.row_number().over(within))
        .join(starts, ["shard", "_piece"])
        .withColumn("slot", F.col("_start") + F.col("_row") - 1)
        .drop("_piece", "_row", "_start")
    )


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write rows that have a ``shard`` as Parquet, one folder per shard, large shards in
    several files. An existing folder is an error."""
    placed.repartition("shard", F.pmod(F.xxhash64("slot"), F.lit(64))).write.option(
        "maxRecordsPerFile", rows_per_file
    ).partitionBy("shard").parquet(path)
