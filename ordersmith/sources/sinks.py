"""Sinks whose text reads back unchanged, and readers for what they wrote.

CSV reports keep padding (no white-space trimming on write), quote fields with commas,
quotes or line breaks, write null as an empty field and an empty string as ``""``, and are
read back by column name as text before casting, so values survive exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersmith.sources.raw import bind_columns


def write_csv_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as header CSV without an index, replacing earlier output at ``path``.

    ``single_file`` puts a small report in one file in its current row order; leave it off
    for large tables."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Stands in for a quoted empty field while reading, so it is told apart from a null.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV as text: an unquoted empty field is null, a quoted ``""`` is the
    empty string, and everything else is kept as written."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return raw.select(
        *[F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns]
    )


def read_csv_report(spark: SparkSession, path: str, schema: StructType, name: str = "report") -> DataFrame:
    """Read a CSV report written by :func:`write_csv_report`, bound by column name and cast
    to ``schema``. No text is treated as a null token: an empty field is null and ``""``
    is the empty string."""
    return bind_columns(read_csv_text(spark, path), schema, name, tokens=())


def json_records(df: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """One JSON object per row, keys in column order, nulls written as JSON null."""
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(*[F.col(c) for c in (key_cols or [])], record.alias("record"))


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines with explicit nulls, replacing earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(table: DataFrame, path: str, by: list[str], rows_per_file: int = 1_000_000) -> None:
    """Write a Parquet table with a folder for each value of the columns ``by``, replacing earlier output.

    The rows of every folder are counted first and dealt over as many files as they need, so files are
    near ``rows_per_file``, never over twice that, and small folders have one. ``table`` is read twice: give a stored one. A null
    value goes to Hive's default partition and reads back as null."""
    sizes = table.groupBy(*(F.col(c).alias(f"__{c}") for c in by)).agg(F.ceil(F.count("*") / rows_per_file).alias("__files"))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by))
    dealt = table.join(sizes, same).withColumn("__file", F.pmod(F.xxhash64(*table.columns), "__files"))
    rows = dealt.repartition(*by, "__file").select(table.columns)
    # Tasks can get several of a folder's parts, as small ones are put together.
    rows.write.mode("overwrite").option("maxRecordsPerFile", 2 * rows_per_file).partitionBy(*by).parquet(path)
