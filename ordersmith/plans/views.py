"""Dashboard views: the filters, search, ranking, shares and display text that the report
dashboard shows, computed as table operations over the stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.functions import count_text, money_text, whole_money_text
from ordersmith.functions.money import EM_DASH

DEFAULT_RANGE_START = "2023-01"
DEFAULT_RANGE_END = "2024-12"
DEFAULT_SEARCH = "an"
UNKNOWN_LABEL = "Unknown"


def revenue_month_range(revenue: DataFrame, start: str | None = DEFAULT_RANGE_START, end: str | None = DEFAULT_RANGE_END) -> DataFrame:
    """Monthly revenue rows with ``start <= order_year_month <= end`` compared as text; an
    absent or empty bound does not restrict."""
    out = revenue
    if start:
        out = out.where(F.col("order_year_month") >= F.lit(start))
    if end:
        out = out.where(F.col("order_year_month") <= F.lit(end))
    return out


def customer_search(top: DataFrame, q: str = DEFAULT_SEARCH) -> DataFrame:
    """Rows whose name or region contains ``q`` as a literal, case-insensitive substring
    (``%`` and ``_`` are ordinary characters; ``q`` is not trimmed). Empty ``q`` keeps all."""
    if not q:
        return top
    needle = F.lower(F.lit(q))
    hit = F.lower("name").contains(needle) | F.lower("region").contains(needle)
    return top.where(F.coalesce(hit, F.lit(False)))


def customer_rank(top: DataFrame, q: str = "") -> DataFrame:
    """The searched rows numbered 1, 2, ... by spend descending, ties by id; numbering is
    done after the search, so there are no gaps. Runs on the top-k rows only."""
    shown = customer_search(top, q)
    w = Window.orderBy(F.desc("total_spend"), F.asc("customer_id"))
    return shown.select(F.row_number().over(w).cast("int").alias("rank"), *top.columns)


def category_order_share(categories: DataFrame) -> DataFrame:
    """Each category's share of all completed orders in the category report."""
    total = F.sum("num_orders").over(Window.partitionBy())
    return categories.select(
        "category", "num_orders", F.try_divide(F.col("num_orders").cast("double"), total.cast("double")).alias("order_share")
    )


def top_customers_display(top: DataFrame) -> DataFrame:
    """Top customers as the dashboard table shows them."""
    ranked = customer_rank(top, "")
    return ranked.select(
        "rank",
        "customer_id",
        F.coalesce("name", F.lit(EM_DASH)).alias("name_label"),
        F.coalesce("region", F.lit(EM_DASH)).alias("region_label"),
        money_text("total_spend").alias("spend_text"),
        F.when(F.col("churned"), F.lit("Churned")).otherwise(F.lit("Active")).alias("status_text"),
    )


def category_display(categories: DataFrame) -> DataFrame:
    """Category performance as the dashboard table shows it."""
    return categories.select(
        F.coalesce("category", F.lit(UNKNOWN_LABEL)).alias("category_label"),
        money_text("total_revenue").alias("revenue_text"),
        money_text("avg_order_value").alias("aov_text"),
        count_text("num_orders").alias("orders_text"),
    )


def region_display(regions: DataFrame) -> DataFrame:
    """Regional results as the dashboard cards show them."""
    return regions.select(
        F.coalesce("region", F.lit(UNKNOWN_LABEL)).alias("region_label"),
        count_text("num_customers").alias("customers_text"),
        count_text("num_orders").alias("orders_text"),
        money_text("total_revenue").alias("revenue_text"),
        money_text("avg_revenue_per_customer").alias("per_customer_text"),
    )


def kpi_display(kpis: DataFrame) -> DataFrame:
    """Headline figures as the dashboard cards show them."""
    return kpis.select(
        count_text("total_orders").alias("orders_text"),
        count_text("total_customers").alias("customers_text"),
        whole_money_text("total_revenue").alias("revenue_text"),
        count_text("active_months").alias("months_text"),
    )
