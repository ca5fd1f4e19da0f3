"""Money sums, order versions and customer activity on written-out rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import raw_orders
from ordersmith import jobs
from ordersmith.functions import money_sum
from ordersmith.plans import cleaning, reports


@pytest.mark.parametrize("amount,copies,total", [(1e8, 100_000, 1e13), (4e-7, 10, 4e-6), (1e30, 2, 2e30)])
def test_money_sums_hold_large_and_tiny_amounts(spark, amount, copies, total):
    rows = spark.range(copies).select(F.lit(amount).alias("x"))
    sums = [rows.repartition(n).agg(money_sum("x")).first()[0] for n in (1, 7)]
    assert sums[0] == sums[1] == pytest.approx(total, rel=1e-12)


def test_latest_status_follows_the_last_correction(spark):
    # Made-up feed; rows are received a minute apart, in this order.
    raw = raw_orders(
        spark,
        [
            ("A", "c", "p", "1", "2024-01-01", "done"),
            ("B", "c", "p", "1", "2024-01-01", "Refunded"),
            ("A", "c", "p", "1", "2024-01-01", "canceled"),
            (None, "c", "p", "1", "2024-01-01", "done"),
            ("B", "c", "p", "1", "2024-01-01", None),
        ],
    )
    rows = reports.order_latest_status(raw.union(raw)).select("order_id", "status", F.minute("received_at"))
    assert sorted(map(tuple, rows.collect())) == [("A", "cancelled", 2), ("B", "pending", 4)]


def test_active_and_returning_customers_count_once_a_month(spark):
    raw = raw_orders(
        spark,
        [
            ("1", "ann", "p", "1", "2023-12-05", "done"),
            ("2", "ann", "p", "1", "2023-12-09", "done"),
            ("3", "ann", "p", "1", "2024-02-01", "done"),
            ("4", "bob", "p", "1", "2023-12-01", "done"),
            ("5", "bob", "p", "1", "2024-01-01", "refunded"),
            ("6", None, "p", "1", "2024-01-01", "done"),
            ("7", "cy", "p", "1", "never", "done"),
        ],
    )
    orders = cleaning.parsed_orders(raw)
    active = reports.monthly_active_customers(orders).collect()
    assert sorted(map(tuple, active)) == [("2023-12", 2), ("2024-02", 1)]
    cohorts = reports.customer_retention(orders).collect()
    assert sorted(map(tuple, cohorts)) == [("2023-12", "2023-12", 0, 2, 2, 1.0), ("2023-12", "2024-02", 2, 2, 1, 0.5)]


def test_each_cleaning_job_needs_only_its_own_table(spark, scratch):
    order = raw_orders(spark, [("1", "c", "p", "2", "2024-03-01", "done")])
    order.write.parquet(f"{scratch}/raw_orders.parquet")
    row = jobs.clean_orders(spark, scratch).first()
    assert (row["amount"], row["order_date"], row["status"]) == (2.0, dt.date(2024, 3, 1), "completed")


def test_a_second_batch_run_replaces_the_first(spark, data_root, scratch):
    runs = [sorted(map(tuple, jobs.run_all_reports(spark, f"{data_root}/sf0.001", scratch).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    served = jobs.report_catalog(spark, f"{data_root}/sf0.001", reports_dir=scratch).collect()
    assert [r[0] for r in served] == sorted({r[0] for r in served})
