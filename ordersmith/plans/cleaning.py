"""Cleaning plans: raw customers to one clean row per id, raw orders to clean orders.

Both take tables as read by ``ordersmith.sources`` (columns bound by name, null tokens as
null) and return lazy DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import (
    is_valid_email,
    normalize_email,
    normalize_status,
    parse_amount,
    parse_order_date,
    parse_signup_ts,
    strip_to_null,
    year_month,
)
from ordersmith.operators import exact_group_median, impute_group_median, keep_latest

UNKNOWN_REGION = "Unknown"

CLEAN_CUSTOMER_COLUMNS = ["customer_id", "name", "email", "region", "signup_date", "is_valid_email"]
CLEAN_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "product",
    "amount",
    "order_date",
    "status",
    "order_year_month",
]


def clean_name(c: Column | str) -> Column:
    """Name stripped of outer white space; blank becomes null."""
    return strip_to_null(c)


def clean_region(c: Column | str) -> Column:
    """Region stripped of outer white space; null or blank becomes Unknown. Case is kept."""
    return F.coalesce(strip_to_null(c), F.lit(UNKNOWN_REGION))


# ---------------------------------------------------------------- customers


def latest_customer_rows(raw: DataFrame) -> DataFrame:
    """Per customer id, the whole raw row whose sign-up parses to the latest time.

    Null times lose. Ties go to the smallest name, email and region as ``clean_customers``
    cleans them, then the raw name, email, region and sign-up text, then the earliest
    ``received_at``; nulls last each time, so only identical rows stay tied."""
    order = [
        F.desc_nulls_last(parse_signup_ts("signup_date")),
        F.asc_nulls_last(clean_name("name")),
        F.asc_nulls_last(normalize_email("email")),
        F.asc_nulls_last(clean_region("region")),
        F.asc_nulls_last("name"),
        F.asc_nulls_last("email"),
        F.asc_nulls_last("region"),
        F.asc_nulls_last("signup_date"),
        F.asc_nulls_last("received_at"),
    ]
    return keep_latest(raw, "customer_id", order).select(*raw.columns)


def typed_customers(raw: DataFrame, signup_ts: Column | None = None, carried: Sequence[Column | str] = ()) -> DataFrame:
    """Every raw row with clean name, email and region and its sign-up time (``signup_ts`` if that is
    parsed already). The columns ``carried`` are added."""
    return raw.select(
        "customer_id",
        clean_name("name").alias("name"),
        normalize_email("email").alias("email"),
        clean_region("region").alias("region"),
        (parse_signup_ts("signup_date") if signup_ts is None else signup_ts).alias("signup_ts"),
        *carried,
    )


def latest_customers(typed: DataFrame) -> DataFrame:
    """The clean row of every customer id: the one with the latest sign-up time, ties by name, email
    and region."""
    order = [F.desc_nulls_last("signup_ts"), *map(F.asc_nulls_last, ("name", "email", "region"))]
    kept = keep_latest(typed.select("customer_id", "name", "email", "region", "signup_ts"), "customer_id", order)
    return kept.select(
        "customer_id",
        "name",
        "email",
        "region",
        F.to_date("signup_ts").alias("signup_date"),
        is_valid_email("email").alias("is_valid_email"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """One clean row per customer id.

    The row with the latest parsed sign-up time wins (null loses; ties by the cleaned name,
    email and region, nulls last). Name is stripped and blank-to-null, region stripped with
    Unknown for missing, email stripped and lower-cased, ``is_valid_email`` flags malformed
    or missing addresses, and ``signup_date`` is the day of the kept time."""
    return latest_customers(typed_customers(raw))


# ---------------------------------------------------------------- orders


def drop_keyless(raw_orders: DataFrame) -> DataFrame:
    """Rows that carry an order id or a customer id (an order is dropped only when both are null)."""
    return raw_orders.where(F.col("order_id").isNotNull() | F.col("customer_id").isNotNull())


def keyless_orders(raw_orders: DataFrame) -> DataFrame:
    """Rows that carry neither an order id nor a customer id: the quarantine."""
    return raw_orders.where(F.col("order_id").isNull() & F.col("customer_id").isNull())


def typed_orders(
    kept: DataFrame, amount: Column | None = None, order_date: Column | None = None, carried: Sequence[Column | str] = ()
) -> DataFrame:
    """``kept`` raw rows with amount and date parsed (unless given) and status normalized; amounts not
    yet imputed. The columns ``carried`` are added."""
    return kept.select(
        "order_id",
        "customer_id",
        "product",
        (parse_amount("amount") if amount is None else amount).alias("amount"),
        (parse_order_date("order_date") if order_date is None else order_date).alias("order_date"),
        normalize_status("status").alias("status"),
        *carried,
    ).withColumn("order_year_month", year_month("order_date"))


def parsed_orders(raw_orders: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Kept rows with amount, date and status parsed; amounts not yet imputed. The columns
    ``carried`` are kept as they are."""
    return typed_orders(drop_keyless(raw_orders), carried=carried)


def newest_version_first(amount: str = "amount") -> list[Column]:
    """Order of the rows of one order id, its current version first: the latest ``received_at``,
    then the smallest status, day, parsed ``amount``, customer and product, nulls last. Only
    equal rows stay tied."""
    ties = ("status", "order_date", amount, "customer_id", "product")
    return [F.desc_nulls_last("received_at"), *map(F.asc_nulls_last, ties)]


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """The current version of every order id, cleaned but without imputed amounts, with its
    ``received_at``. Rows without an order id are left out."""
    named = parsed_orders(raw_orders.where(F.col("order_id").isNotNull()), ["received_at"])
    return keep_latest(named, "order_id", newest_version_first())


def product_median_amounts(parsed: DataFrame) -> DataFrame:
    """Exact median amount per product text over parsed orders of any status or date."""
    return exact_group_median(parsed, "product", "amount", median_col="median_amount", count_col="amounts")


def impute_order_amounts(parsed: DataFrame) -> DataFrame:
    """Parsed orders with ``parsed_amount``, the imputed ``amount`` and an ``imputed`` flag."""
    filled = impute_group_median(parsed, "product", "amount", parsed_col="parsed_amount", flag_col="imputed")
    return filled.select("order_id", "product", "parsed_amount", "amount", "imputed")


def with_imputed_amounts(parsed: DataFrame) -> DataFrame:
    """Parsed orders with each missing amount filled by its product's median. The rows are read
    several times, so store them first if parsing is costly."""
    return impute_group_median(parsed, "product", "amount").select(*CLEAN_ORDER_COLUMNS)


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Clean order rows: keyless rows dropped, amounts parsed and imputed by product
    median, dates parsed, status normalized, month added. Repeats are kept."""
    return with_imputed_amounts(parsed_orders(raw_orders))


def clean_orders_without_imputation(raw_orders: DataFrame) -> DataFrame:
    """Clean order rows with the parsed amount left as is (for incremental intake)."""
    return parsed_orders(raw_orders).select(*CLEAN_ORDER_COLUMNS)
