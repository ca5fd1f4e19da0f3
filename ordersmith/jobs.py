"""Entry points: one function per report or check, each taking ``(spark, data_dir)``.

``data_dir`` holds the three raw tables as ``raw_orders``, ``raw_customers`` and
``products`` (Parquet). Jobs whose purpose includes storing a result write it into a new
folder under the cluster's shared work folder (``spark.checkpoint.dir``) and return the
stored rows read back; the others return lazy DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import (
    normalize_email,
    normalize_status,
    null_tokens_to_null,
    parse_amount,
    parse_order_date,
    parse_signup_ts,
    is_valid_email,
)
from ordersmith.functions.dates import guess_date
from ordersmith.functions.text import NULL_TOKENS
from ordersmith.operators import approx_group_quantiles, impute_group_median
from ordersmith.plans import batch, cleaning, enrich, quality, reports, staging, versions, views
from ordersmith.plans.cleaning import clean_name, clean_region
from ordersmith.session import run_folder
from ordersmith.sources import raw as raw_sources
from ordersmith.sources.catalog import REPORT_SCHEMAS, load_report, report_path
from ordersmith.sources.sinks import json_records, read_csv_report, write_csv_report, write_partitioned, write_table

# ---------------------------------------------------------------- inputs


def _raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_sources.read_raw_orders(spark, raw_sources.table_path(data_dir, "raw_orders"))


def _raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_sources.read_raw_customers(spark, raw_sources.table_path(data_dir, "raw_customers"))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_sources.read_checked_products(spark, raw_sources.table_path(data_dir, "products"))


def _stored_column(spark: SparkSession, data_dir: str, table: str, column: str) -> DataFrame:
    """One column exactly as stored, null tokens not applied (for per-value mappings that
    treat tokens themselves)."""
    return spark.read.parquet(raw_sources.table_path(data_dir, table)).select(F.col(column).cast("string").alias("raw_value"))


def _stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored copy of the parsed feed, so the text is parsed once though rows are read several times."""
    return _stored_table(spark, "parsed_orders", _parsed_orders(spark, data_dir))


def _clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_imputed_amounts(_stored_orders(spark, data_dir))


def _parsed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders whose missing amounts stay null, for reports that use no amount."""
    return cleaning.parsed_orders(_raw_orders(spark, data_dir))


def _order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed dates of the kept orders: the same dates as the clean and enriched orders,
    without imputation or joins, for the churn anchor."""
    return cleaning.parsed_orders(_raw_orders(spark, data_dir)).select("order_date")


def _clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(_raw_customers(spark, data_dir))


def _stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers to join orders with. Joining stored rows lets Spark split the orders of
    a hot customer over tasks; it can't while the same stage still removes duplicates."""
    return _stored_table(spark, "customers_clean", _clean_customers(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enriched_orders(
        _clean_orders(spark, data_dir), _stored_customers(spark, data_dir), _products(spark, data_dir)
    )


def _with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders with catalog columns, for reports that use nothing of the customer."""
    return enrich.orders_with_products(_clean_orders(spark, data_dir), _products(spark, data_dir))


def _stored_report(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a report as header CSV into a new run folder and return it read back."""
    folder = run_folder(spark, name)
    write_csv_report(df, report_path(folder, name))
    return load_report(spark, folder, name)


def _stored_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a table as Parquet into a new run folder and return it read back."""
    path = f"{run_folder(spark, name)}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- readers


def read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order feed, bound by column name, null tokens as null."""
    return _raw_orders(spark, data_dir)


def read_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customer register, bound by column name, null tokens as null."""
    return _raw_customers(spark, data_dir)


def read_checked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog; fails when missing or empty."""
    return _products(spark, data_dir)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every column of the three raw tables as read."""
    return quality.null_profile(
        {
            "raw_orders": _raw_orders(spark, data_dir),
            "raw_customers": _raw_customers(spark, data_dir),
            "products": _products(spark, data_dir),
        }
    )


# ---------------------------------------------------------------- per-value parsers


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order-date text and the date it parses to."""
    texts = _raw_orders(spark, data_dir).where(F.col("order_date").isNotNull()).select(F.col("order_date").alias("raw_value")).distinct()
    return texts.select("raw_value", parse_order_date("raw_value").alias("order_date"))


def guess_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order-date text read in one of the three fixed formats, or else guessed from any
    written form."""
    texts = _raw_orders(spark, data_dir).where(F.col("order_date").isNotNull()).select(F.col("order_date").alias("raw_value")).distinct()
    return texts.select("raw_value", *written_day("raw_value"))


def written_day(column: str) -> list[Column]:
    """A date in one of the three fixed formats, or else guessed from any written form, and the ``method``."""
    fixed = parse_order_date(column, formats=("yyyy-M-d", "d/M/yyyy", "M-d-yyyy"))
    guessed = guess_date(column)
    method = F.when(fixed.isNotNull(), F.lit("fixed")).when(guessed.isNotNull(), F.lit("guessed"))
    return [F.coalesce(fixed, guessed).alias("order_date"), method.alias("method")]


def order_slip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on every hand-written order slip, and how it was read."""
    slips = spark.read.parquet(raw_sources.table_path(data_dir, "order_slips"))
    return slips.select("slip_id", *written_day("order_date"))


def parse_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sign-up text, its parsed time and day."""
    texts = _raw_customers(spark, data_dir).where(F.col("signup_date").isNotNull()).select(F.col("signup_date").alias("raw_value")).distinct()
    ts = parse_signup_ts("raw_value")
    return texts.select("raw_value", ts.alias("signup_ts"), F.to_date(ts).alias("signup_date"))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct amount text and the number it reads as (null unless plain)."""
    texts = _raw_orders(spark, data_dir).where(F.col("amount").isNotNull()).select(F.col("amount").alias("raw_value")).distinct()
    return texts.select("raw_value", parse_amount("raw_value").alias("amount"))


def normalize_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored status text (null as one row) and its normalized status."""
    texts = _stored_column(spark, data_dir, "raw_orders", "status").distinct()
    return texts.select("raw_value", normalize_status("raw_value").alias("status"))


def email_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored email text (null as one row), normalized and validated."""
    texts = _stored_column(spark, data_dir, "raw_customers", "email").distinct()
    email = normalize_email(null_tokens_to_null("raw_value"))
    return texts.select("raw_value", email.alias("email"), is_valid_email(email).alias("is_valid_email"))


def clean_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored region text (null as one row) and its clean region."""
    texts = _stored_column(spark, data_dir, "raw_customers", "region").distinct()
    return texts.select("raw_value", clean_region(null_tokens_to_null("raw_value")).alias("region"))


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null stored name text and its clean name."""
    texts = _stored_column(spark, data_dir, "raw_customers", "name").where(F.col("raw_value").isNotNull()).distinct()
    return texts.select("raw_value", clean_name(null_tokens_to_null("raw_value")).alias("name"))


# ---------------------------------------------------------------- cleaning


def product_median_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median order amount per product text, the value used to fill missing amounts."""
    return cleaning.product_median_amounts(_parsed_orders(spark, data_dir))


def approx_product_median_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median amount per product from a mergeable quantile sketch."""
    parsed = cleaning.parsed_orders(_raw_orders(spark, data_dir))
    return approx_group_quantiles(parsed, "product", "amount", [0.5], ["approx_median"], count_col="amounts").select(
        "product", "approx_median", "amounts"
    )


def impute_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept order rows with parsed and imputed amounts and a filled flag."""
    return cleaning.impute_order_amounts(_stored_orders(spark, data_dir))


def latest_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id, the whole raw row with the latest parsed sign-up time."""
    return cleaning.latest_customer_rows(_raw_customers(spark, data_dir))


def keyless_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows with neither id, written to a quarantine table."""
    return _stored_table(spark, "keyless_orders", cleaning.keyless_orders(_raw_orders(spark, data_dir)))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers, written as the customers_clean table with its cleaning report and
    the list of unparseable sign-up dates beside it; returns the stored table."""
    folder = run_folder(spark, "clean_customers")
    staged = staging.stage_customers(_raw_customers(spark, data_dir), folder)
    write_csv_report(staged.report(), f"{folder}/customer_cleaning_report")
    write_table(staging.unparsed_values(staged.parsed, "raw_customers", "customer_id"), f"{folder}/rejects")
    return staged.clean


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders, written as the orders_clean table with its cleaning report and the
    list of unparseable dates and amounts beside it; returns the stored table."""
    folder = run_folder(spark, "clean_orders")
    staged = staging.stage_orders(_raw_orders(spark, data_dir), folder)
    write_csv_report(staged.report(), f"{folder}/order_cleaning_report")
    write_table(staging.unparsed_values(staged.parsed, "raw_orders", "order_id"), f"{folder}/rejects")
    return staged.clean


def orders_clean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders written partitioned by month; rows per stored partition."""
    path = f"{run_folder(spark, 'orders_clean_by_month')}/orders_clean"
    write_partitioned(_stored_table(spark, "orders_clean", _clean_orders(spark, data_dir)), path, ["order_year_month"])
    return spark.read.parquet(path).groupBy("order_year_month").agg(F.count(F.lit(1)).alias("rows"))


def customer_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the customer cleaning."""
    return staging.stage_customers(_raw_customers(spark, data_dir), run_folder(spark, "customer_cleaning_report")).report()


def order_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the order cleaning."""
    return staging.stage_orders(_raw_orders(spark, data_dir), run_folder(spark, "order_cleaning_report")).report()


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dates and amounts that cleaning could not parse, written as a rejects table."""
    folder = run_folder(spark, "unparseable_values")
    orders, _ = staging.parse_orders(_raw_orders(spark, data_dir), folder)
    customers, _ = staging.parse_customers(_raw_customers(spark, data_dir), folder)
    return _stored_table(spark, "rejects", staging.all_unparsed_values(orders, customers))


def null_token_choice(
    spark: SparkSession, data_dir: str, tokens: dict[str, raw_sources.TokenChoice] | None = None
) -> DataFrame:
    """Cells of the raw tables that hold a null token, and whether ``tokens``, by table, read them
    as null. By default all do, but for the region ``NA``, which can be a real one."""
    schemas = {"raw_orders": raw_sources.ORDER_SCHEMA, "raw_customers": raw_sources.CUSTOMER_SCHEMA, "products": raw_sources.PRODUCT_SCHEMA}
    as_stored = {
        name: raw_sources.bind_columns(raw_sources.read_table(spark, raw_sources.table_path(data_dir, name)), schema, name, tokens=())
        for name, schema in schemas.items()
    }
    if tokens is None:
        tokens = {"raw_customers": {"region": tuple(t for t in NULL_TOKENS if t != "NA")}}
    return quality.null_token_cells(as_stored, tokens)


def order_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids and product names on orders that match nothing only because of case or outer
    white space, with the entry meant."""
    return quality.order_key_repairs(_parsed_orders(spark, data_dir), _raw_customers(spark, data_dir), _products(spark, data_dir))


def duplicate_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids registered more than once."""
    return reports.duplicate_customer_rows(_raw_customers(spark, data_dir))


# ---------------------------------------------------------------- clean-order breakdowns


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders per normalized status."""
    return reports.status_counts(_parsed_orders(spark, data_dir))


def order_year_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders per month bucket, undated ones included."""
    return reports.order_year_months(_parsed_orders(spark, data_dir))


def monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated clean orders per month and status, with shares of the month."""
    return reports.monthly_status_counts(_parsed_orders(spark, data_dir))


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on more than one clean row."""
    return reports.repeated_order_ids(_clean_orders(spark, data_dir))


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders whose normalized status is completed."""
    return reports.completed(_clean_orders(spark, data_dir))


def churn_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest order date and the churn cutoff 90 days before it."""
    return reports.churn_cutoff(_order_dates(spark, data_dir))


def recent_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed clean orders on or after the churn cutoff."""
    parsed = _stored_orders(spark, data_dir)
    return reports.recent_completed_orders(cleaning.with_imputed_amounts(parsed), dated_orders=parsed.select("order_date"))


def order_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every order, for feeds that send an order again when it changes."""
    return reports.order_latest_status(_raw_orders(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month as delivered, beside the revenue with every order counted
    once at its latest version."""
    parsed = _stored_table(spark, "order_versions", cleaning.parsed_orders(_raw_orders(spark, data_dir), ["received_at"]))
    priced = impute_group_median(parsed, "product", "amount", parsed_col="parsed_amount")
    return reports.revenue_restatement(_stored_table(spark, "priced_order_versions", priced))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least one completed order per month."""
    return reports.monthly_active_customers(_parsed_orders(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month buy again in later months."""
    return reports.customer_retention(_parsed_orders(spark, data_dir))


# ---------------------------------------------------------------- customers and orders


def churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn flag of every clean customer."""
    parsed = _stored_orders(spark, data_dir)
    return reports.churn_flags(parsed, _clean_customers(spark, data_dir), dated_orders=parsed.select("order_date"))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order summary per clean customer."""
    parsed = _stored_orders(spark, data_dir)
    orders, dates = cleaning.with_imputed_amounts(parsed), parsed.select("order_date")
    return reports.customer_order_summary(orders, _clean_customers(spark, data_dir), dated_orders=dates)


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers per sign-up month."""
    return reports.signup_cohorts(_parsed_orders(spark, data_dir), _clean_customers(spark, data_dir))


def invalid_email_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of invalid emails per region."""
    return reports.invalid_email_share_by_region(_clean_customers(spark, data_dir))


def ordering_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ids on clean orders and whether each is known."""
    return reports.ordering_customer_ids(_parsed_orders(spark, data_dir), _clean_customers(spark, data_dir))


def region_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordering customers per region."""
    return reports.region_customer_counts(_parsed_orders(spark, data_dir), _clean_customers(spark, data_dir))


def approx_region_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per region."""
    return reports.approx_region_customer_counts(_parsed_orders(spark, data_dir), _clean_customers(spark, data_dir))


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean order with its clean customer attached."""
    return enrich.orders_with_customers(_clean_orders(spark, data_dir), _stored_customers(spark, data_dir))


def orders_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders with catalog products attached by exact name."""
    return enrich.orders_with_products(_clean_orders(spark, data_dir), _products(spark, data_dir))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders with no known customer or product, written as a flagged table."""
    flagged = reports.orphan_orders(
        _parsed_orders(spark, data_dir), _stored_customers(spark, data_dir), _products(spark, data_dir)
    )
    return _stored_table(spark, "orphan_orders", flagged)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, revenue and median amount per catalog product."""
    return reports.product_performance(_clean_orders(spark, data_dir), _products(spark, data_dir))


# ---------------------------------------------------------------- enriched reports


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders joined to clean customers and the catalog, stored for the reports with the
    counts of unmatched orders beside it; returns the stored table."""
    folder = run_folder(spark, "enriched_orders")
    customers = _stored_customers(spark, data_dir)
    write_table(enrich.orders_with_customers(_clean_orders(spark, data_dir), customers), f"{folder}/orders_with_customers")
    with_customers = spark.read.parquet(f"{folder}/orders_with_customers")
    joined = enrich.attach_products(with_customers, _products(spark, data_dir)).select(*enrich.ENRICHED_COLUMNS)
    write_table(joined, f"{folder}/enriched_orders")
    stored = spark.read.parquet(f"{folder}/enriched_orders")
    write_csv_report(quality.unmatched_report(with_customers, stored), f"{folder}/unmatched_report")
    return stored


def unmatched_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without a customer and without a catalog product."""
    orders, customers = _parsed_orders(spark, data_dir), _stored_customers(spark, data_dir)
    with_customers = _stored_table(spark, "orders_with_customers", enrich.orders_with_customers(orders, customers))
    return quality.unmatched_report(with_customers, enrich.attach_products(with_customers, _products(spark, data_dir)))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month, written as the monthly_revenue report."""
    return _stored_report(spark, "monthly_revenue", reports.monthly_revenue(_with_products(spark, data_dir)))


def _top_and_dates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The top customers, and the dates of all orders that their churn flags refer to."""
    parsed = _stored_orders(spark, data_dir)
    orders, dates = cleaning.with_imputed_amounts(parsed), parsed.select("order_date")
    enriched = enrich.enriched_orders(orders, _stored_customers(spark, data_dir), _products(spark, data_dir))
    return reports.top_customers(enriched, dated_orders=dates), dates


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten customers with churn flags, written as the top_customers report with the
    latest order date and cutoff beside it."""
    top, dates = _top_and_dates(spark, data_dir)
    folder = run_folder(spark, "top_customers")
    write_csv_report(top, report_path(folder, "top_customers"))
    write_csv_report(reports.churn_cutoff(dates), f"{folder}/churn_cutoff")
    return load_report(spark, folder, "top_customers")


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per category, written as the category_performance report."""
    return _stored_report(spark, "category_performance", reports.category_performance(_with_products(spark, data_dir)))


def regional_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per region, written as the regional_analysis report."""
    return _stored_report(spark, "regional_analysis", reports.regional_analysis(_enriched(spark, data_dir)))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed spend of every known customer."""
    return reports.customer_spend(_enriched(spark, data_dir)).drop("last_completed_date")


def monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month and region."""
    return reports.monthly_revenue_by(_enriched(spark, data_dir), "region")


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month and category."""
    return reports.monthly_revenue_by(_with_products(spark, data_dir), "category")


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of completed amounts per category."""
    done = reports.completed(_with_products(spark, data_dir)).where(F.col("amount").isNotNull())
    return approx_group_quantiles(done, "category", "amount", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], count_col="amounts")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals for the dashboard."""
    orders = cleaning.drop_keyless(_raw_orders(spark, data_dir))
    customers = _raw_customers(spark, data_dir).select("customer_id").distinct()
    return reports.kpi_summary(orders, customers, reports.monthly_revenue(_with_products(spark, data_dir)))


# ---------------------------------------------------------------- whole batch and serving


def _batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> batch.BatchRun:
    raw_orders, raw_customers, products = batch.read_inputs(spark, data_dir)
    folder = out_dir or run_folder(spark, "run_all_reports")
    return batch.run_all_reports(spark, raw_orders, raw_customers, products, folder)


def run_all_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole batch; returns the manifest of outputs and their row counts. A run into the
    same ``out_dir`` replaces the outputs of the run before it."""
    return _batch(spark, data_dir, out_dir).manifest


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch; returns its one-row summary."""
    return _batch(spark, data_dir).summary


def report_catalog(
    spark: SparkSession, data_dir: str, name: str = "monthly_revenue", reports_dir: str | None = None
) -> DataFrame:
    """One stored report by name, from the batch outputs in ``reports_dir``; without it the batch
    runs first."""
    return load_report(spark, reports_dir or _batch(spark, data_dir).folder, name)


def report_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top customers report written as header CSV and read back."""
    path = f"{run_folder(spark, 'report_csv_round_trip')}/top_customers"
    write_csv_report(_top(spark, data_dir), path)
    return read_csv_report(spark, path, REPORT_SCHEMAS["top_customers"], "top_customers")


def report_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top customers report as one JSON object per row, nulls explicit."""
    return json_records(_top(spark, data_dir), key_cols=["customer_id"])


def report_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run and publish the batch as of the end of every year in which orders arrived, and show what each
    run says about the revenue of every month. Versions go under ``root``.

    The feed is parsed once, and every run reads the parsed rows received up to the end of its year."""
    root = root or run_folder(spark, "report_versions")
    raw_orders, raw_customers, products = batch.read_inputs(spark, data_dir)
    parsed = run_folder(spark, "parsed_arrivals")
    orders, customers = staging.parse_order_arrivals(raw_orders, parsed), staging.parse_customer_arrivals(raw_customers, parsed)
    for year in orders.metrics:
        versions.publish_run(spark, root, dt.date(year, 12, 31), orders.until(year), customers.until(year), products)
    return versions.revenue_by_run(spark, root)


# ---------------------------------------------------------------- dashboard views


def _top(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_and_dates(spark, data_dir)[0]


def revenue_month_range(spark: SparkSession, data_dir: str, start: str | None = views.DEFAULT_RANGE_START, end: str | None = views.DEFAULT_RANGE_END) -> DataFrame:
    """Monthly revenue between two months, either bound optional."""
    return views.revenue_month_range(reports.monthly_revenue(_with_products(spark, data_dir)), start, end)


def customer_search(spark: SparkSession, data_dir: str, q: str = views.DEFAULT_SEARCH) -> DataFrame:
    """Top customers whose name or region contains ``q``."""
    return views.customer_search(_top(spark, data_dir), q)


def customer_rank(spark: SparkSession, data_dir: str, q: str = "") -> DataFrame:
    """Top customers numbered from 1 after an optional search."""
    return views.customer_rank(_top(spark, data_dir), q)


def category_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of completed orders."""
    return views.category_order_share(reports.category_performance(_with_products(spark, data_dir)))


def top_customers_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top customers as the dashboard shows them."""
    return views.top_customers_display(_top(spark, data_dir))


def category_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category performance as the dashboard shows it."""
    return views.category_display(reports.category_performance(_with_products(spark, data_dir)))


def region_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional results as the dashboard shows them."""
    return views.region_display(reports.regional_analysis(_enriched(spark, data_dir)))


def kpi_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures as the dashboard shows them."""
    return views.kpi_display(kpi_summary(spark, data_dir))
