"""Corrected orders, restated revenue, key repairs, null tokens by column and stored analysis.

All rows are made up for these tests."""

import datetime as dt

import pytest

from helpers import products
from ordersmith.operators import impute_group_median
from ordersmith.plans import batch, cleaning, reports
from ordersmith.sources.raw import CUSTOMER_SCHEMA, ORDER_SCHEMA, EmptyInputError, bind_columns
from ordersmith.sources.sinks import write_csv_report
from ordersmith.streaming import order_versions
from ordersmith.streaming.sources import read_order_stream


def day(n):
    return dt.datetime(2024, 5, n)


FEED = [
    ("A1", "C1", "Lamp", "10", "2024-01-05", "refunded", day(9)),  # the correction comes first
    ("A1", "C1", "Lamp", "10", "2024-01-05", "completed", day(1)),
    ("A2", "C1", "Lamp", None, "2024-01-06", "completed", day(2)),
    ("A2", "C1", "Lamp", None, "2024-01-06", "completed", day(2)),
    ("A3", "C2", "Lamp", "30", "2024-02-06", "pending", day(3)),
    ("A3", "C2", "Lamp", "30", "2024-02-06", "cancelled", day(3)),  # a tie: the first status by name
    (None, "C2", "Lamp", "5", "2024-02-07", "completed", day(4)),
    (None, None, "Lamp", "7", "2024-02-07", "completed", day(4)),
]
CURRENT = {("A1", "refunded", 10.0), ("A2", "completed", None), ("A3", "cancelled", 30.0)}


def feed(spark, rows=FEED):
    return bind_columns(spark.createDataFrame(rows, ORDER_SCHEMA), ORDER_SCHEMA, "raw_orders")


def test_order_upsert_keeps_current_versions_whatever_the_batches(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i, rows in enumerate([FEED[:1], FEED[1:4], FEED[:3], FEED[4:], FEED[1:2]]):
        feed(spark, rows).coalesce(1).write.parquet(f"{landing}/{i}")
        order_versions.run_order_upsert(spark, read_order_stream(spark, landing), out, fold_every=2)
        found = order_versions.current_order_table(spark, out).collect()
        assert len(found) == len({r["order_id"] for r in found})
    assert {(r["order_id"], r["status"], r["amount"]) for r in found} == CURRENT
    assert order_versions.orders_without_id(spark, out).count() == 2


def test_restated_revenue_counts_every_order_once(spark):
    parsed = cleaning.parsed_orders(feed(spark), ["received_at"])
    rows = reports.revenue_restatement(impute_group_median(parsed, "product", "amount", parsed_col="parsed_amount"))
    # The median of 10, 10, 30, 30 and 5 fills A2; A1 was refunded later.
    assert sorted(map(tuple, rows.collect())) == [("2024-01", 3, 30.0, 1, 10.0), ("2024-02", 1, 5.0, 1, 5.0)]


def test_stored_analysis_reads_typed_text_and_replaces_its_reports(spark, scratch):
    orders = [("A1", "C1", "Lamp", "10.5", "2024-01-05", "completed", "2024-01"), ("A2", None, "Lamp", "2", "2024-13-45", "completed", None)]
    customers = [("C1", "Ann", None, "North", "soon", "false"), (None, "Guest", None, "South", None, "false")]
    text = lambda rows, columns: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    write_csv_report(text(orders, cleaning.CLEAN_ORDER_COLUMNS), f"{scratch}/clean/orders_clean")
    write_csv_report(text(customers, cleaning.CLEAN_CUSTOMER_COLUMNS), f"{scratch}/clean/customers_clean")
    catalog = products(spark, [("P1", "Lamp", "Home", 1.0)])
    for null_safe, guest in ((True, {("South", 2.0, 1)}), (False, set())):
        rows = batch.rerun_analysis(spark, f"{scratch}/clean", catalog, f"{scratch}/reports", null_safe).collect()
        assert {tuple(r)[1:] for r in rows if r["report"] == "regional_analysis"} == {("North", 10.5, 1)} | guest
        assert [tuple(r)[1:] for r in rows if r["report"] == "monthly_revenue"] == [("2024-01", 10.5, None)]
    write_csv_report(text(orders, cleaning.CLEAN_ORDER_COLUMNS).limit(0), f"{scratch}/clean/orders_clean")
    with pytest.raises(EmptyInputError):
        batch.rerun_analysis(spark, f"{scratch}/clean", catalog, f"{scratch}/reports")
