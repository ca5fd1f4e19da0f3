"""Raw table readers.

Tables may be Parquet (typed) or header CSV (all text). Either way the reader selects the
declared columns **by name**, casts them to the declared types, ignores extra columns and
fails on a missing one. Text equal to a null token becomes null; all other text is kept
byte for byte, padding included.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from ordersmith.functions.text import NULL_TOKENS, null_tokens_to_null
from ordersmith.sources.exports import read_records

ORDER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("product", StringType()),
        StructField("amount", StringType()),
        StructField("order_date", StringType()),
        StructField("status", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

CUSTOMER_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("region", StringType()),
        StructField("signup_date", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("unit_price", DoubleType()),
    ]
)


#: Texts read as null: in every column, or by column with the usual ones in all others.
TokenChoice = tuple[str, ...] | Mapping[str, tuple[str, ...]]


def tokens_of(column: str, tokens: TokenChoice) -> tuple[str, ...]:
    """The texts that ``tokens`` make null in ``column``."""
    return tokens.get(column, NULL_TOKENS) if isinstance(tokens, Mapping) else tokens


#: Scan partitions of a small table: a few gigabytes at Spark's usual partition size.
SMALL_PARTITIONS = 32


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


class EmptyInputError(ValueError):
    """An input table that must have data rows has none."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Spread a small table that arrives in fewer partitions than the cluster has cores (such
    as one file with a single row group) over the cores before per-row parsing.

    A table of more than ``SMALL_PARTITIONS`` scan partitions is left as it is, so large inputs
    pay no extra shuffle, whatever the size of the cluster. The round-robin spread keeps column
    pruning (only the columns a query uses are read), and Spark sorts rows locally before
    dealing them out, so a retried task sends every row to the same place again."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_PARTITIONS):
        return df.repartition(min(cores, 4 * SMALL_PARTITIONS))
    return df


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", line_breaks: bool = False) -> DataFrame:
    """Read a table as stored. CSV is read with a header, every column as text, an empty
    field as null, and no white space trimmed. Large CSV files are read in parallel pieces;
    set ``line_breaks`` for files with line breaks inside fields, whose records are put together first."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        form = {"escape": '"', "multiLine": str(line_breaks), "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        table = spark.read.options(**form).option("header", True).option("inferSchema", False).csv(path)
        if not line_breaks:
            return table
        # Spark reads a file with line breaks in fields in one task, so only the column names come from there.
        names = ", ".join(f"`{c.replace('`', '``')}` string" for c in table.columns)
        record = F.regexp_replace("record_text", r"\r\z", "")
        return read_records(spark, path).where(record != "").select(F.from_csv(record, names, form).alias("row")).select("row.*")
    raise ValueError(f"unsupported table format {fmt!r}")


def bind_columns(
    df: DataFrame,
    schema: StructType,
    table: str,
    tokens: TokenChoice = NULL_TOKENS,
) -> DataFrame:
    """Select ``schema``'s columns by name, in schema order, with its types.

    Text columns have null tokens turned into null; other columns are cast with
    ``try_cast`` after the same token check, so a stray token in a CSV number is null."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        src = df.schema[f.name].dataType
        c = F.col(f.name)
        if isinstance(src, StringType):
            if chosen := tokens_of(f.name, tokens):
                c = null_tokens_to_null(c, chosen)
            if not isinstance(f.dataType, StringType):
                c = c.try_cast(f.dataType)
        elif src != f.dataType:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_raw_orders(
    spark: SparkSession, path: str, fmt: str = "parquet", tokens: TokenChoice = NULL_TOKENS
) -> DataFrame:
    """The raw order feed with its declared schema and text equal to one of ``tokens`` as null;
    choose them by column where a token can be a real value, such as a region ``NA``."""
    return bind_columns(spread_over_cores(read_table(spark, path, fmt)), ORDER_SCHEMA, "raw_orders", tokens)


def read_raw_customers(
    spark: SparkSession, path: str, fmt: str = "parquet", tokens: TokenChoice = NULL_TOKENS
) -> DataFrame:
    """The raw customer register with its declared schema and text equal to one of ``tokens`` as null;
    choose them by column where a token can be a real value, such as a region ``NA``."""
    return bind_columns(spread_over_cores(read_table(spark, path, fmt)), CUSTOMER_SCHEMA, "raw_customers", tokens)


def read_checked(
    spark: SparkSession, path: str, schema: StructType, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Read and bind a table, failing when the path is missing or the table has no rows.

    A missing path fails in the reader with an error naming the path; emptiness is checked
    with ``isEmpty``, which stops at the first row."""
    stored = read_table(spark, path, fmt)
    if stored.isEmpty():
        raise EmptyInputError(f"{table}: input has no data rows: {path}")
    return bind_columns(spread_over_cores(stored), schema, table)


def read_checked_products(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The product catalog, failing when it is missing or empty."""
    return read_checked(spark, path, PRODUCT_SCHEMA, "products", fmt)
