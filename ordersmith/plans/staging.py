"""Clean the raw tables into stored ones, reading their text once.

The parsed rows are written first, each with the values that could not be parsed; clean tables and
rejects both start from them. The metrics of the cleaning are observed while the tables are written,
so no report scans a table again. They are taken in the stage that writes, where Spark counts every
task once however often it runs.

Runs over a growing feed share their parsed rows: ``parse_order_arrivals`` and
``parse_customer_arrivals`` store them by the year in which they were received.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordersmith.functions import parse_amount, parse_order_date, parse_signup_ts
from ordersmith.plans import cleaning
from ordersmith.sources.sinks import write_table

CUSTOMER_INPUT_COLUMNS = ["customer_id", "name", "email", "region", "signup_date"]
ORDER_INPUT_COLUMNS = ["order_id", "customer_id", "product", "amount", "order_date", "status"]


@dataclass
class Staged:
    """A cleaned table: its ``parsed`` and ``clean`` rows as stored, and ``metrics`` by name."""

    parsed: DataFrame
    clean: DataFrame
    metrics: dict[str, int]

    def report(self) -> DataFrame:
        """The metrics as rows of ``metric`` and ``value``."""
        return self.clean.sparkSession.createDataFrame(list(self.metrics.items()), "metric string, value long")


@dataclass
class ParsedTable:
    """The stored ``rows`` of a raw table, parsed, and the ``metrics`` of the raw table."""

    rows: DataFrame
    metrics: dict[str, int]


@dataclass
class Arrivals:
    """The parsed ``rows`` of a raw table, stored by ``received_year``, and the ``metrics`` of the raw
    rows of every year."""

    rows: DataFrame
    metrics: dict[int, dict[str, int]]

    def until(self, year: int) -> ParsedTable:
        """What was received up to the end of ``year``."""
        names = next(iter(self.metrics.values()), {})
        seen = [of_year for y, of_year in self.metrics.items() if y <= year]
        return ParsedTable(self.rows.where(F.col("received_year") <= year).drop("received_year"), {n: sum(m[n] for m in seen) for n in names})


def _nulls(when: str, columns: Sequence[str]) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(f"null_{when}_{c}") for c in columns]


def _written(df: DataFrame, path: str, observed: Observation) -> tuple[DataFrame, dict[str, int]]:
    """``df`` stored at ``path`` and read back, with what was observed while writing it."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path), observed.get


def _unparsed(values: Mapping[str, Column]) -> Column:
    """The text of each column in ``values`` whose parsed value is null, if it has any."""
    found = [F.when(parsed.isNull() & F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c, parsed in values.items()]
    return F.array_compact(F.array(*found)).alias("unparsed")


def _store_arrivals(read: DataFrame, metrics: Sequence[Column], rows: DataFrame, path: str) -> Arrivals:
    """``rows``, made from those of ``read``, stored at ``path`` by the year of ``received_at``, with the
    ``metrics`` of ``read`` for every year."""
    year = F.year("received_at").alias("received_year")
    counted = read.where(F.col("received_at").isNotNull()).groupBy(year).agg(*metrics).orderBy("received_year").collect()
    rows = rows.withColumn("received_year", year)
    rows.write.mode("overwrite").partitionBy("received_year").parquet(path)
    # With its schema given, a table without rows can be read too.
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return Arrivals(stored, {r["received_year"]: {n: v for n, v in r.asDict().items() if n != "received_year"} for r in counted})


KEYLESS = "order_id is null and customer_id is null"


def _read_orders(raw_orders: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The raw orders with ``parsed_amount`` and ``parsed_order_date``, and the metrics to take of them."""
    parsed = {"amount": parse_amount("amount"), "order_date": parse_order_date("order_date")}
    keyless = F.expr(KEYLESS)
    metrics = [
        F.count("*").alias("rows_before"),
        F.count_if(keyless).alias("keyless_dropped"),
        F.count_if(~keyless & F.col("parsed_amount").isNull()).alias("amounts_null_before_fill"),
    ]
    return raw_orders.select("*", *(c.alias(f"parsed_{n}") for n, c in parsed.items())), metrics + _nulls("before", ORDER_INPUT_COLUMNS)


def _kept_orders(read: DataFrame) -> DataFrame:
    unparsed = _unparsed({c: F.col(f"parsed_{c}") for c in ("order_date", "amount")})
    kept = read.where(~F.expr(KEYLESS))
    return cleaning.typed_orders(kept, amount=F.col("parsed_amount"), order_date=F.col("parsed_order_date"), carried=["received_at", unparsed])


def parse_orders(raw_orders: DataFrame, folder: str) -> tuple[DataFrame, dict[str, int]]:
    """The kept orders, parsed but without imputed amounts, stored in ``folder`` with the column
    ``unparsed``; and the metrics of the raw table."""
    observed = Observation()
    read, metrics = _read_orders(raw_orders)
    return _written(_kept_orders(read.observe(observed, *metrics)), f"{folder}/parsed_orders", observed)


def parse_order_arrivals(raw_orders: DataFrame, folder: str) -> Arrivals:
    """The rows of ``parse_orders`` for runs that each see the orders received up to the end of a year."""
    read, metrics = _read_orders(raw_orders)
    return _store_arrivals(read, metrics, _kept_orders(read), f"{folder}/parsed_orders")


def stage_orders(orders: DataFrame | ParsedTable, folder: str) -> Staged:
    """Clean orders stored in ``folder`` as ``orders_clean``, from raw or from parsed ones."""
    parsed, before = (orders.rows, orders.metrics) if isinstance(orders, ParsedTable) else parse_orders(orders, folder)
    observed = Observation()
    metrics = [F.count("*").alias("rows_after"), F.count_if(F.col("amount").isNull()).alias("amounts_null_after_fill")]
    clean = cleaning.with_imputed_amounts(parsed).observe(observed, *metrics, *_nulls("after", ORDER_INPUT_COLUMNS))
    clean, after = _written(clean, f"{folder}/orders_clean", observed)
    return Staged(parsed, clean, before | after)


def _read_customers(raw_customers: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The raw customers with ``signup_ts``, and the metrics to take of them."""
    read = raw_customers.select("*", parse_signup_ts("signup_date").alias("signup_ts"))
    return read, [F.count("*").alias("rows_before"), *_nulls("before", CUSTOMER_INPUT_COLUMNS)]


def _typed_customers(read: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    unparsed = _unparsed({"signup_date": F.col("signup_ts")})
    return cleaning.typed_customers(read, signup_ts=F.col("signup_ts"), carried=[*carried, unparsed])


def parse_customers(raw_customers: DataFrame, folder: str) -> tuple[DataFrame, dict[str, int]]:
    """All customer rows with clean values, stored in ``folder`` with the column ``unparsed``; and
    the metrics of the raw table."""
    observed = Observation()
    read, metrics = _read_customers(raw_customers)
    return _written(_typed_customers(read.observe(observed, *metrics)), f"{folder}/parsed_customers", observed)


def parse_customer_arrivals(raw_customers: DataFrame, folder: str) -> Arrivals:
    """The rows of ``parse_customers`` for runs that each see the customers received up to the end of a year."""
    read, metrics = _read_customers(raw_customers)
    return _store_arrivals(read, metrics, _typed_customers(read, ["received_at"]), f"{folder}/parsed_customers")


def stage_customers(customers: DataFrame | ParsedTable, folder: str) -> Staged:
    """Clean customers stored in ``folder`` as ``customers_clean``, from raw or from parsed ones."""
    parsed, before = (customers.rows, customers.metrics) if isinstance(customers, ParsedTable) else parse_customers(customers, folder)
    observed = Observation()
    metrics = [F.count("*").alias("rows_after"), F.count_if(~F.col("is_valid_email")).alias("invalid_emails")]
    clean = cleaning.latest_customers(parsed).observe(observed, *metrics, *_nulls("after", CUSTOMER_INPUT_COLUMNS))
    clean, after = _written(clean, f"{folder}/customers_clean", observed)
    metrics = before | after
    return Staged(parsed, clean, metrics | {"duplicates_removed": metrics["rows_before"] - metrics["rows_after"]})


def unparsed_values(parsed: DataFrame, source: str, record_id: str) -> DataFrame:
    """Every value of the ``parsed`` rows that could not be parsed: ``source``, ``column_name``,
    ``record_id`` and ``raw_value``."""
    found = parsed.select(F.col(record_id).alias("record_id"), F.explode("unparsed").alias("u"))
    return found.select(F.lit(source).alias("source"), "u.column_name", "record_id", "u.raw_value")


def all_unparsed_values(parsed_orders: DataFrame, parsed_customers: DataFrame) -> DataFrame:
    """The values of both tables that could not be parsed."""
    orders = unparsed_values(parsed_orders, "raw_orders", "order_id")
    return orders.unionByName(unparsed_values(parsed_customers, "raw_customers", "customer_id"))
