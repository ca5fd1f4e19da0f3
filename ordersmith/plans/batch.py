"""The whole batch: clean both raw tables, join once, write two clean tables and four
reports, plus cleaning reports, rejects and a run summary.

Clean tables and the joined table are written as Parquet under the output folder and read
back, so later stages start from stored data (no long lineage to recompute after a lost
executor) and each report reads only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersmith.plans import quality, reports
from ordersmith.plans.enrich import attach_products, enriched_orders, orders_with_customers
from ordersmith.plans.staging import ParsedTable, all_unparsed_values, stage_customers, stage_orders
from ordersmith.sources.catalog import REPORT_SCHEMAS, load_report, report_path
from ordersmith.sources.raw import (
    CUSTOMER_SCHEMA,
    ORDER_SCHEMA,
    EmptyInputError,
    read_checked,
    read_checked_products,
    table_path,
)
from ordersmith.sources.sinks import read_csv_report, write_csv_report, write_table

CLEAN_OUTPUTS = ["customers_clean", "orders_clean"]
REPORT_OUTPUTS = ["monthly_revenue", "top_customers", "category_performance", "regional_analysis"]
OUTPUTS = CLEAN_OUTPUTS + REPORT_OUTPUTS


@dataclass
class BatchRun:
    """Where a batch run wrote its outputs, and small tables describing the run."""

    folder: str
    manifest: DataFrame
    summary: DataFrame
    customer_report: DataFrame
    order_report: DataFrame
    unmatched: DataFrame


def read_inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw tables of ``data_dir``, checked: a missing or empty input fails."""
    raw_orders = read_checked(spark, table_path(data_dir, "raw_orders", fmt), ORDER_SCHEMA, "raw_orders", fmt)
    raw_customers = read_checked(spark, table_path(data_dir, "raw_customers", fmt), CUSTOMER_SCHEMA, "raw_customers", fmt)
    products = read_checked_products(spark, table_path(data_dir, "products", fmt), fmt)
    return raw_orders, raw_customers, products


def build_reports(enriched: DataFrame, dated_orders: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four reports over the joined table."""
    return {
        "monthly_revenue": reports.monthly_revenue(enriched),
        "top_customers": reports.top_customers(enriched, dated_orders=dated_orders),
        "category_performance": reports.category_performance(enriched),
        "regional_analysis": reports.regional_analysis(enriched),
    }


class Steps:
    """Steps of a run, each done once: a table in the run's folder names those that are finished."""

    def __init__(self, spark: SparkSession, folder: str, resume: bool) -> None:
        self.spark, self.path = spark, f"{folder}/finished_steps"
        self.finished = set()
        if resume:
            try:
                self.finished = {r["step"] for r in spark.read.schema("step string").parquet(self.path).collect()}
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
        else:
            spark.createDataFrame([], "step string").write.mode("overwrite").parquet(self.path)

    def do(self, step: str, write: Callable[[], None]) -> None:
        """Run ``write`` unless ``step`` is finished, then note that it is."""
        if step not in self.finished:
            write()
            self.spark.createDataFrame([(step,)], "step string").coalesce(1).write.mode("append").parquet(self.path)


def run_all_reports(
    spark: SparkSession,
    raw_orders: DataFrame | ParsedTable,
    raw_customers: DataFrame | ParsedTable,
    products: DataFrame,
    out_dir: str,
    resume: bool = False,
) -> BatchRun:
    """Run the batch into ``out_dir``, replacing earlier outputs there. With ``resume`` a run that was
    broken off goes on after its last finished step, from the tables it stored. Tables parsed before, as
    runs over a growing feed share them, are taken as they are.

    Readers of ``out_dir`` can meet new reports beside old ones while this runs; use
    ``plans.versions`` to publish them together."""
    out = out_dir.rstrip("/")
    steps = Steps(spark, out, resume)

    def clean_customers() -> None:
        staged = stage_customers(raw_customers, out)
        write_csv_report(staged.report(), f"{out}/customer_cleaning_report")

    def clean_orders() -> None:
        staged = stage_orders(raw_orders, out)
        write_csv_report(staged.report(), f"{out}/order_cleaning_report")

    steps.do("clean customers", clean_customers)
    steps.do("clean orders", clean_orders)
    customers, orders = (spark.read.parquet(f"{out}/{name}") for name in CLEAN_OUTPUTS)
    parsed_customers, parsed_orders = (
        given.rows if isinstance(given, ParsedTable) else spark.read.parquet(f"{out}/{name}")
        for name, given in (("parsed_customers", raw_customers), ("parsed_orders", raw_orders))
    )
    steps.do("rejects", lambda: write_table(all_unparsed_values(parsed_orders, parsed_customers), f"{out}/rejects"))

    steps.do("join", lambda: write_table(enriched_orders(orders, customers, products), f"{out}/enriched_orders"))
    enriched = spark.read.parquet(f"{out}/enriched_orders")
    unmatched = quality.unmatched_report(orders_with_customers(orders, customers), enriched)
    steps.do("unmatched orders", lambda: write_csv_report(unmatched, f"{out}/unmatched_report"))

    for name, df in build_reports(enriched, dated_orders=orders).items():
        steps.do(name, lambda: write_csv_report(df, report_path(out, name)))
    stored = {name: load_report(spark, out, name) for name in REPORT_OUTPUTS}

    counts = {"customers_clean": customers, "orders_clean": orders, **stored}
    manifest = None
    for name in OUTPUTS:
        row = counts[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        manifest = row if manifest is None else manifest.unionByName(row)

    cutoff = reports.churn_cutoff(orders)
    summary = cutoff.select(
        "latest_order_date",
        "churn_cutoff",
        *[stored[n].select(F.count(F.lit(1))).scalar().alias(f"{n}_rows") for n in REPORT_OUTPUTS],
    )
    write_csv_report(summary, f"{out}/run_summary")
    return BatchRun(
        folder=out,
        manifest=manifest,
        summary=spark.read.option("header", True).csv(f"{out}/run_summary").select(
            F.col("latest_order_date").cast("date"),
            F.col("churn_cutoff").cast("date"),
            *[F.col(f"{n}_rows").cast("long") for n in REPORT_OUTPUTS],
        ),
        customer_report=spark.read.option("header", True).csv(f"{out}/customer_cleaning_report").select(
            "metric", F.col("value").cast("long")
        ),
        order_report=spark.read.option("header", True).csv(f"{out}/order_cleaning_report").select(
            "metric", F.col("value").cast("long")
        ),
        unmatched=spark.read.option("header", True).csv(f"{out}/unmatched_report").select(
            *[F.col(c).cast("long") for c in ("orders_without_customer", "orders_without_product")]
        ),
    )


CLEAN_SCHEMAS = {
    "customers_clean": "customer_id string, name string, email string, region string, signup_date date, is_valid_email boolean",
    "orders_clean": "order_id string, customer_id string, product string, amount double, order_date date, status string, order_year_month string",
}
#: What names a row of each report, and its revenue.
REPORT_ITEMS = {
    "monthly_revenue": ("order_year_month", "total_revenue"),
    "top_customers": ("customer_id", "total_spend"),
    "category_performance": ("category", "total_revenue"),
    "regional_analysis": ("region", "total_revenue"),
}


def read_clean_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A clean table stored as CSV text, with its declared types. Date text that is no date is
    null; a missing table or one without rows is an error."""
    path = f"{folder.rstrip('/')}/{name}"
    rows = read_csv_report(spark, path, StructType.fromDDL(CLEAN_SCHEMAS[name]), name)
    if rows.isEmpty():
        raise EmptyInputError(f"{name}: input has no data rows: {path}")
    return rows


def rerun_analysis(spark: SparkSession, clean_dir: str, products: DataFrame, out_dir: str, null_safe: bool = True) -> DataFrame:
    """The analysis alone, over clean tables stored as CSV text in ``clean_dir``: writes the four
    reports and the counts of unmatched orders to ``out_dir``, replacing earlier ones.

    Returns ``report``, ``item``, ``revenue`` and ``num_orders`` of every report row. With
    ``null_safe`` orders without a customer id belong to the customer without one."""
    out = out_dir.rstrip("/")
    orders, customers = (read_clean_csv(spark, clean_dir, name) for name in ("orders_clean", "customers_clean"))
    write_table(orders_with_customers(orders, customers, null_safe), f"{out}/orders_with_customers")
    with_customers = spark.read.parquet(f"{out}/orders_with_customers")
    write_table(attach_products(with_customers, products), f"{out}/enriched_orders")
    enriched = spark.read.parquet(f"{out}/enriched_orders")
    write_csv_report(quality.unmatched_report(with_customers, enriched), f"{out}/unmatched_report")
    result = None
    for name, df in build_reports(enriched, dated_orders=with_customers).items():
        write_csv_report(df, report_path(out, name))
        stored, (item, revenue) = load_report(spark, out, name), REPORT_ITEMS[name]
        num_orders = F.col("num_orders") if "num_orders" in stored.columns else F.lit(None).cast("long")
        rows = stored.select(F.lit(name).alias("report"), F.col(item).alias("item"), F.col(revenue).alias("revenue"), num_orders.alias("num_orders"))
        result = rows if result is None else result.unionByName(rows)
    return result


__all__ = ["BatchRun", "OUTPUTS", "REPORT_SCHEMAS", "build_reports", "read_inputs", "rerun_analysis", "run_all_reports"]
