"""Reports over the enriched orders (and over clean orders and customers).

Every grouped report drops rows whose group key is null. Money is summed exactly with
``money_sum`` (null as 0) and only category and regional reports round, after aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import money_mean, money_sum, normalize_status, round2
from ordersmith.operators import exact_group_median, keep_latest, left_join_exact
from ordersmith.plans.cleaning import newest_version_first

COMPLETED = "completed"
DEFAULT_TOP_K = 10
DEFAULT_CHURN_DAYS = 90

MONTHLY_REVENUE_COLUMNS = ["order_year_month", "total_revenue"]
TOP_CUSTOMER_COLUMNS = ["customer_id", "name", "region", "total_spend", "churned"]
CATEGORY_COLUMNS = ["category", "total_revenue", "avg_order_value", "num_orders"]
REGION_COLUMNS = ["region", "num_orders", "total_revenue", "num_customers", "avg_revenue_per_customer"]


def completed(df: DataFrame) -> DataFrame:
    """Rows whose normalized status is completed."""
    return df.where(F.col("status") == F.lit(COMPLETED))


def latest_order_date(orders: DataFrame) -> Column:
    """Scalar subquery: the greatest order date over all rows, whatever status or customer."""
    return orders.select(F.max("order_date")).scalar()


def churn_cutoff(orders: DataFrame, churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """One row: the latest order date and the cutoff ``churn_days`` before it (both null if
    no order is dated). Never today's date."""
    return orders.agg(F.max("order_date").alias("latest_order_date")).select(
        "latest_order_date",
        F.date_sub("latest_order_date", churn_days).alias("churn_cutoff"),
    )


def is_churned(last_completed: Column, orders: DataFrame, churn_days: int = DEFAULT_CHURN_DAYS) -> Column:
    """True unless the last completed order is on or after the cutoff."""
    cutoff = F.date_sub(latest_order_date(orders), churn_days)
    return ~F.coalesce(last_completed >= cutoff, F.lit(False))


def monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Completed revenue per order month, ascending; undated orders excluded, orders of
    unknown customers or products included (a doubly listed product counts twice)."""
    return (
        completed(enriched)
        .where(F.col("order_year_month").isNotNull())
        .groupBy("order_year_month")
        .agg(money_sum("amount").alias("total_revenue"))
        .orderBy("order_year_month")
    )


def customer_spend(enriched: DataFrame) -> DataFrame:
    """Completed spend and order count of every customer with a known id, name and region."""
    return (
        completed(enriched)
        .where(F.col("customer_id").isNotNull() & F.col("name").isNotNull() & F.col("region").isNotNull())
        .groupBy("customer_id", "name", "region")
        .agg(
            money_sum("amount").alias("total_spend"),
            F.count("order_id").alias("num_orders"),
            F.max("order_date").alias("last_completed_date"),
        )
    )


def top_customers(
    enriched: DataFrame,
    k: int = DEFAULT_TOP_K,
    churn_days: int = DEFAULT_CHURN_DAYS,
    dated_orders: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` customers with the largest completed spend (ties by id), with a churn flag:
    churned unless a completed order falls on or after ``churn_days`` before the latest
    order of any status. The limit is the report itself (a top-k); it runs as a map-side
    top-k, so no task sees more than ``k`` rows per partition.

    ``dated_orders`` is any table with the same ``order_date`` values as ``enriched`` (such
    as the parsed orders); the latest date is read from it instead of the joined table."""
    top = customer_spend(enriched).orderBy(F.desc("total_spend"), F.asc("customer_id")).limit(k)
    anchor = enriched if dated_orders is None else dated_orders
    return top.select(
        "customer_id",
        "name",
        "region",
        "total_spend",
        is_churned(F.col("last_completed_date"), anchor, churn_days).alias("churned"),
    ).orderBy(F.desc("total_spend"), F.asc("customer_id"))


def category_performance(enriched: DataFrame) -> DataFrame:
    """Completed revenue, mean order value and order count per category, largest revenue
    first (ties by category), money rounded to cents after aggregating."""
    agg = (
        completed(enriched)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            money_sum("amount").alias("total_revenue"),
            money_mean("amount").alias("avg_order_value"),
            F.count("order_id").alias("num_orders"),
        )
    )
    return agg.orderBy(F.desc("total_revenue"), F.asc("category")).select(
        "category",
        round2("total_revenue").alias("total_revenue"),
        round2("avg_order_value").alias("avg_order_value"),
        "num_orders",
    )


def regional_analysis(enriched: DataFrame) -> DataFrame:
    """Orders, revenue, ordering customers and revenue per customer by region over every
    status; orders of unknown customers drop out, Unknown is a region."""
    agg = (
        enriched.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count("order_id").alias("num_orders"),
            money_sum("amount").alias("total_revenue"),
            F.count_distinct("customer_id").alias("num_customers"),
        )
    )
    return agg.select(
        "region",
        "num_orders",
        round2("total_revenue").alias("total_revenue"),
        "num_customers",
        round2(F.try_divide(F.col("total_revenue"), F.col("num_customers").cast("double"))).alias(
            "avg_revenue_per_customer"
        ),
    ).orderBy("region")


def kpi_summary(orders: DataFrame, customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Headline totals: clean orders, clean customers, completed revenue and active months."""
    return revenue.agg(
        money_sum("total_revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("active_months"),
    ).select(
        orders.select(F.count(F.lit(1))).scalar().alias("total_orders"),
        customers.select(F.count(F.lit(1))).scalar().alias("total_customers"),
        "total_revenue",
        "active_months",
    )


# ---------------------------------------------------------------- finer breakdowns


def monthly_revenue_by(enriched: DataFrame, dimension: str) -> DataFrame:
    """Completed revenue and order count per order month and ``dimension``."""
    return (
        completed(enriched)
        .where(F.col("order_year_month").isNotNull() & F.col(dimension).isNotNull())
        .groupBy("order_year_month", dimension)
        .agg(money_sum("amount").alias("total_revenue"), F.count("order_id").alias("num_orders"))
    )


def product_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog row: completed orders with an id whose product equals its name, their
    revenue and median amount; products never ordered get zeros and a null median."""
    done = completed(orders).where(F.col("order_id").isNotNull() & F.col("product").isNotNull())
    sums = done.groupBy("product").agg(
        F.count(F.lit(1)).alias("num_orders"), money_sum("amount").alias("total_revenue")
    )
    medians = exact_group_median(done, "product", "amount", median_col="median_amount").select(
        "product", "median_amount"
    )
    stats = sums.join(medians, "product", "left").withColumnRenamed("product", "product_name")
    return products.join(stats, "product_name", "left").select(
        "product_id",
        "product_name",
        "category",
        F.coalesce("num_orders", F.lit(0)).cast("long").alias("num_orders"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        "median_amount",
    )


def status_counts(orders: DataFrame) -> DataFrame:
    """Clean orders per normalized status."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("num_orders"))


def order_year_months(orders: DataFrame) -> DataFrame:
    """Clean orders per month bucket, the undated ones as a null bucket."""
    return orders.groupBy("order_year_month").agg(F.count(F.lit(1)).alias("num_orders"))


def monthly_status_counts(orders: DataFrame) -> DataFrame:
    """Dated clean orders per month and status, with each status's share of its month."""
    from pyspark.sql import Window

    counts = (
        orders.where(F.col("order_year_month").isNotNull())
        .groupBy("order_year_month", "status")
        .agg(F.count(F.lit(1)).alias("num_orders"))
    )
    month_total = F.sum("num_orders").over(Window.partitionBy("order_year_month"))
    return counts.withColumn("share", F.col("num_orders") / month_total)


def churn_flags(
    orders: DataFrame, customers: DataFrame, churn_days: int = DEFAULT_CHURN_DAYS, dated_orders: DataFrame | None = None
) -> DataFrame:
    """Per clean customer: last completed order date and churn flag. ``dated_orders``
    optionally supplies the order dates for the latest-date anchor."""
    last = (
        completed(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_completed_date"))
    )
    return (
        customers.select("customer_id")
        .join(last, "customer_id", "left")
        .select(
            "customer_id",
            "last_completed_date",
            is_churned(F.col("last_completed_date"), orders if dated_orders is None else dated_orders, churn_days).alias("churned"),
        )
    )


def customer_order_summary(
    orders: DataFrame, customers: DataFrame, churn_days: int = DEFAULT_CHURN_DAYS, dated_orders: DataFrame | None = None
) -> DataFrame:
    """One row per clean customer with order counts, completed spend, first and last order
    day and the churn flag; customers without orders get zeros and nulls."""
    is_done = F.col("status") == F.lit(COMPLETED)
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("num_orders"),
            F.count_if(is_done).alias("completed_orders"),
            money_sum(F.when(is_done, F.col("amount"))).alias("completed_spend"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max(F.when(is_done, F.col("order_date"))).alias("last_completed_date"),
        )
    )
    return (
        customers.select("customer_id", "region")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            "region",
            F.coalesce("num_orders", F.lit(0)).cast("long").alias("num_orders"),
            F.coalesce("completed_orders", F.lit(0)).cast("long").alias("completed_orders"),
            F.coalesce("completed_spend", F.lit(0.0)).alias("completed_spend"),
            "first_order_date",
            "last_order_date",
            is_churned(F.col("last_completed_date"), orders if dated_orders is None else dated_orders, churn_days).alias(
                "churned"
            ),
        )
    )


def recent_completed_orders(
    orders: DataFrame, churn_days: int = DEFAULT_CHURN_DAYS, dated_orders: DataFrame | None = None
) -> DataFrame:
    """Completed orders dated on or after the churn cutoff."""
    cutoff = F.date_sub(latest_order_date(orders if dated_orders is None else dated_orders), churn_days)
    return completed(orders).where(F.col("order_date") >= cutoff)


def ordering_customer_ids(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct non-null customer ids on clean orders, and whether each is a known customer."""
    ids = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    known = customers.select("customer_id", F.lit(True).alias("known"))
    return ids.join(known, "customer_id", "left").select(
        "customer_id", F.coalesce("known", F.lit(False)).alias("known")
    )


def region_customer_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct ordering customers per region of the matched customers."""
    ids = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (
        ids.join(customers.select("customer_id", "region"), "customer_id")
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("num_customers"))
    )


def approx_region_customer_counts(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering customers per region from a HyperLogLog++ sketch (relative standard
    deviation ``rsd``), for feeds where exact distinct counts are too costly."""
    matched = orders.where(F.col("customer_id").isNotNull()).select("customer_id").join(
        customers.select("customer_id", "region"), "customer_id"
    )
    return matched.groupBy("region").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def invalid_email_share_by_region(customers: DataFrame) -> DataFrame:
    """Clean customers per region with the count and share of missing or malformed emails."""
    return (
        customers.groupBy("region")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(~F.col("is_valid_email")).alias("invalid_emails"))
        .withColumn("invalid_share", F.col("invalid_emails") / F.col("customers"))
    )


def signup_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean customers per sign-up month, with valid emails and how many ever ordered."""
    ids = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    ordered = ids.select("customer_id", F.lit(True).alias("__ordered"))
    return (
        customers.join(ordered, "customer_id", "left")
        .groupBy(F.date_format("signup_date", "yyyy-MM").alias("signup_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("is_valid_email")).alias("valid_emails"),
            F.count_if(F.col("__ordered").isNotNull()).alias("ordering_customers"),
        )
    )


def repeated_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids on two or more clean rows, with their distinct statuses and whether every
    row agrees in every clean column.

    Rows are first counted per distinct whole row (copies collapse on the map side and a
    hot id spreads over many tasks), then per order id."""
    variants = orders.where(F.col("order_id").isNotNull()).groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        variants.groupBy("order_id")
        .agg(
            F.sum("__n").alias("num_rows"),
            F.count_distinct("status").alias("distinct_statuses"),
            F.count(F.lit(1)).alias("__variants"),
        )
        .where(F.col("num_rows") >= 2)
        .select(
            "order_id",
            F.col("num_rows").cast("long").alias("num_rows"),
            F.col("distinct_statuses").cast("long").alias("distinct_statuses"),
            (F.col("__variants") == 1).alias("identical"),
        )
    )


def duplicate_customer_rows(raw_customers: DataFrame) -> DataFrame:
    """Customer ids with two or more raw rows, the rows keep-latest removes, and their
    distinct parsed sign-up times."""
    from ordersmith.functions import parse_signup_ts

    return (
        raw_customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct(parse_signup_ts("signup_date")).alias("distinct_signup_dates"),
        )
        .where(F.col("raw_rows") >= 2)
        .select("customer_id", "raw_rows", (F.col("raw_rows") - 1).alias("rows_removed"), "distinct_signup_dates")
    )


def orphan_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean orders matching no clean customer or no catalog product (null never matches)."""
    known_customers = customers.select("customer_id", F.lit(True).alias("__has_customer"))
    known_products = products.select(F.col("product_name").alias("product"), F.lit(True).alias("__has_product")).distinct()
    ids = orders.select("order_id", "customer_id", "product")
    with_customer = left_join_exact(ids, known_customers, "customer_id", "customer_id")
    flagged = (
        left_join_exact(with_customer, known_products.withColumnRenamed("product", "__name"), "product", "__name")
        .select(
            "order_id",
            "customer_id",
            "product",
            F.col("__has_customer").isNull().alias("no_customer"),
            F.col("__has_product").isNull().alias("no_product"),
        )
    )
    return flagged.where(F.col("no_customer") | F.col("no_product"))


def order_latest_status(raw_orders: DataFrame) -> DataFrame:
    """One row per order id: the normalized status of the row received last, and when that was.

    Of rows received at the same time the alphabetically first status counts. Rows are
    reduced before they are shuffled, so an order sent very often burdens no task."""
    newest_first = F.struct(-F.unix_micros(F.col("received_at").cast("timestamp")), normalize_status("status").alias("status"))
    return (
        raw_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(newest_first)["status"].alias("status"), F.max("received_at").cast("timestamp").alias("received_at"))
    )


def revenue_restatement(orders: DataFrame) -> DataFrame:
    """Completed revenue per month as delivered, and restated with every order counted once at
    its current version.

    ``orders`` are clean orders with ``parsed_amount`` and ``received_at``. Orders without an id
    can't be told apart from one another, so all of them count."""

    def by_month(rows: DataFrame, name: str) -> DataFrame:
        dated = completed(rows).where(F.col("order_year_month").isNotNull())
        return dated.groupBy("order_year_month").agg(
            F.count(F.lit(1)).alias(f"{name}_orders"), money_sum("amount").alias(f"{name}_revenue")
        )

    named = F.col("order_id").isNotNull()
    current = keep_latest(orders.where(named), "order_id", newest_version_first("parsed_amount")).unionByName(orders.where(~named))
    return by_month(orders, "delivered").join(by_month(current, "restated"), "order_year_month", "left").select(
        "order_year_month",
        "delivered_orders",
        "delivered_revenue",
        F.coalesce("restated_orders", F.lit(0)).alias("restated_orders"),
        F.coalesce("restated_revenue", F.lit(0.0)).alias("restated_revenue"),
    )


def active_customer_months(orders: DataFrame) -> DataFrame:
    """Each customer id with each month in which it has a completed order."""
    dated = completed(orders).where(F.col("customer_id").isNotNull() & F.col("order_year_month").isNotNull())
    return dated.select("customer_id", "order_year_month").distinct()


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Distinct customers with a completed order per month."""
    return active_customer_months(orders).groupBy("order_year_month").agg(F.count(F.lit(1)).alias("active_customers"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """For customers who first bought in each month: how many bought in that and in each later
    month, and their share of the cohort."""
    active = active_customer_months(orders)
    first = active.groupBy("customer_id").agg(F.min("order_year_month").alias("cohort_month"))
    counts = (
        active.join(first, "customer_id")
        .groupBy("cohort_month", "order_year_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    month = lambda c: F.to_date(F.concat(c, F.lit("-01")))
    since = F.months_between(month(F.col("order_year_month")), month(F.col("cohort_month"))).cast("int")
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "order_year_month",
        since.alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retained_share"),
    )
