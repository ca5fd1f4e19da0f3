"""Enrichment: clean orders left-joined to clean customers and the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.operators import left_join_exact
from ordersmith.plans.cleaning import CLEAN_CUSTOMER_COLUMNS, CLEAN_ORDER_COLUMNS

CUSTOMER_ATTRIBUTES = [c for c in CLEAN_CUSTOMER_COLUMNS if c != "customer_id"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "unit_price"]
ENRICHED_COLUMNS = CLEAN_ORDER_COLUMNS + CUSTOMER_ATTRIBUTES + PRODUCT_COLUMNS


def orders_with_customers(orders: DataFrame, customers: DataFrame, null_safe: bool = False) -> DataFrame:
    """Every clean order with its clean customer's attributes, or nulls when none matches.
    Clean customer ids are unique, so the row count is the order count. With ``null_safe`` an
    order without a customer id gets the customer without one, if there is such a row."""
    customers = customers.select(*CLEAN_CUSTOMER_COLUMNS)
    if null_safe:
        named = customers.where("customer_id is not null")
        unnamed = customers.where("customer_id is null").drop("customer_id")
        matched = left_join_exact(orders.where("customer_id is not null"), named, "customer_id", "customer_id")
        # The one customer without an id is attached to all orders without one; no key is shuffled.
        joined = matched.unionByName(orders.where("customer_id is null").join(F.broadcast(unnamed.limit(1)), F.lit(True), "left"))
    else:
        joined = left_join_exact(orders, customers, "customer_id", "customer_id")
    return joined.select(*CLEAN_ORDER_COLUMNS, *CUSTOMER_ATTRIBUTES)


def attach_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders left-joined to catalog rows whose ``product_name`` equals ``product`` exactly.

    A name listed twice in the catalog gives two rows. Spark broadcasts the catalog if its
    size allows."""
    joined = left_join_exact(orders, products.select(*PRODUCT_COLUMNS), "product", "product_name")
    return joined.select(*orders.columns, *PRODUCT_COLUMNS)


def orders_with_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Clean orders with catalog columns attached by exact product name."""
    return attach_products(orders.select(*CLEAN_ORDER_COLUMNS), products)


def enriched_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The 16-column joined table behind the reports: clean order columns, customer
    attributes, then catalog columns as stored."""
    return attach_products(orders_with_customers(orders, customers), products).select(*ENRICHED_COLUMNS)
