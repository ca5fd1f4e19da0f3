"""Whole-number vectors, and pairing blocks of them so that tasks compare all rows with all queries.

Scores are inner products of whole numbers, so they are exact and ties are real.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.common import send_library, stored

#: Components are held within this bound, so that scores of up to 2,000 of them fit a long.
LARGEST = 1 << 26


def whole_vectors(df: DataFrame, key: str, vector: str, label: str | None = None, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``parts`` (``floor(scale * x)`` of each component) of the rows of ``df`` with
    a key and a vector of finite numbers, stored.

    Rows without a key, a vector or a label that is asked for, and those with a null, infinite or NaN
    component, take no part. Of rows with the same key the smallest label and vector counts."""
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~F.coalesce(odd, F.lit(False)))
    if label:
        kept = kept.where(F.col(label).isNotNull())
    row = F.struct((F.col(label) if label else F.lit(0)).cast("long").alias("label"), F.transform(vector, whole).alias("parts"))
    one = kept.select(F.col(key).cast("long").alias("id"), row.alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    return stored(one.select("id", "row.*"), "whole-vectors")


def matrix(parts: pa.ChunkedArray, width: int) -> np.ndarray:
    """Arrays of whole numbers as the rows of a matrix; shorter ones end in zeros."""
    parts = parts.combine_chunks()
    sizes = np.diff(parts.offsets.to_numpy())
    values = parts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``.

    Doubles hold them exactly up to 2**53, and multiply much faster than longs."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    compare: Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], Sequence[np.ndarray]],
    result: str,
    query_block: int = 4096,
    row_block: int = 32768,
) -> DataFrame:
    """``compare`` applied to every block of ``queries`` with every block of ``rows``, both with ``id`` and
    ``parts``; its arrays are the columns of ``result``.

    Blocks hold about the given numbers of rows, whatever the sizes of the tables, and rows are at least
    spread over all cores. ``compare`` gets each table's columns as arrays, ``parts`` as a matrix, by
    ascending ``id``."""
    send_library()
    spark = rows.sparkSession
    n_queries, n_rows = queries.count(), rows.count()
    query_blocks = -(-n_queries // query_block) or 1
    row_blocks = max(-(-n_rows // row_block), min(n_rows, spark.sparkContext.defaultParallelism), 1)
    names = [f.split()[0] for f in result.split(", ")]
    schema = spark.createDataFrame([], result).schema

    def columns(table: pa.Table, width: int) -> dict[str, np.ndarray]:
        table = table.sort_by("id")
        rest = [c for c in table.column_names if c not in ("parts", "query_block", "row_block")]
        return {c: table[c].to_numpy() for c in rest} | {"parts": matrix(table["parts"], width)}

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found: Sequence = [[]] * len(names)
        if len(left) and len(right):
            width = max(1, *(int(np.diff(t["parts"].combine_chunks().offsets.to_numpy()).max()) for t in (left, right)))
            found = compare(columns(left, width), columns(right, width))
        types = {"long": pa.int64(), "int": pa.int32()}
        return pa.table({f.name: pa.array(x, type=types[f.dataType.simpleString().replace("bigint", "long")]) for f, x in zip(schema, found, strict=True)})

    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", block(query_blocks).alias("query_block")).select("*", every(row_blocks).alias("row_block"))
    right = rows.select("*", block(row_blocks).alias("row_block")).select("*", every(query_blocks).alias("query_block"))
    keys = ("query_block", "row_block")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, result)
