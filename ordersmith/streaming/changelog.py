"""Idempotent micro-batch sinks and the tables they build.

Every micro-batch is written to its own folder with overwrite, so a replayed batch replaces its
own output. Appended rows (intake) are read back as the union of all batches. Keyed rows
(running aggregates, upserts) are read back as one row per key. So that reading them does not
slow down as batches pile up, every ``FOLD_EVERY`` batches the current rows are stored as a
whole; reading starts from there. Older folders are no longer read and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EPOCH = "epoch"
#: Tells the folders of changes from those of whole tables.
CONTENT = "log_content"
FOLD_EVERY = 50


def upsert_writer(
    path: str, keys: Sequence[str], order: Sequence[Column] = (), fold_every: int = FOLD_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch by ``keys``; read the table with
    :func:`latest_rows` and the same ``keys`` and ``order``."""
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{CONTENT}=changes/{EPOCH}={batch_id}")
        if (batch_id + 1) % fold_every == 0:
            table = latest_rows(batch.sparkSession, root, keys, order)
            table.write.mode("overwrite").parquet(f"{root}/{CONTENT}=table/{EPOCH}={batch_id}")

    return write


def appended_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended in ``epoch`` folders, without the epoch column."""
    return spark.read.parquet(path).drop(EPOCH)


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """The current row of every key: the first by ``order``, then the one written last."""
    log = spark.read.parquet(path)
    changes, tables = F.col(CONTENT) == "changes", F.col(CONTENT) == "table"
    written = log.groupBy(CONTENT, EPOCH).count()
    newest = written.where(changes).agg(F.max(EPOCH))
    # A whole table counts once a later batch exists: only then is it sure to be complete.
    base = written.where(tables & (F.col(EPOCH) < newest.scalar())).agg(F.max(EPOCH)).first()[0]
    if base is not None:
        log = log.where((tables & (F.col(EPOCH) == base)) | (changes & (F.col(EPOCH) > base)))
    else:
        log = log.where(changes)
    w = Window.partitionBy(*keys).orderBy(*order, F.desc(EPOCH))
    return log.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn", EPOCH, CONTENT)


def run_available(query_builder, checkpoint: str):
    """Start ``query_builder`` (a ``DataStreamWriter``) to process everything available now,
    then stop; progress is kept in ``checkpoint`` so the next run resumes after it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
