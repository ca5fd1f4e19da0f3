"""Readers and sinks. Raw tables are bound by column name and declared types; sinks write
header CSV, JSON records and partitioned tables whose text reads back unchanged."""

from ordersmith.sources.raw import (
    CUSTOMER_SCHEMA,
    ORDER_SCHEMA,
    PRODUCT_SCHEMA,
    EmptyInputError,
    MissingColumnError,
    bind_columns,
    read_checked,
    read_checked_products,
    read_raw_customers,
    read_raw_orders,
    read_table,
    table_path,
)

__all__ = [
    "CUSTOMER_SCHEMA",
    "ORDER_SCHEMA",
    "PRODUCT_SCHEMA",
    "EmptyInputError",
    "MissingColumnError",
    "bind_columns",
    "read_checked",
    "read_checked_products",
    "read_raw_customers",
    "read_raw_orders",
    "read_table",
    "table_path",
]
