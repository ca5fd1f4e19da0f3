"""Reports over one small feed, with results worked out by hand."""

import datetime as dt

import pytest

from helpers import products, raw_customers, raw_orders
from ordersmith import jobs
from ordersmith.plans import views

ORDERS = [
    ("O1", "C1", "Pen", "10.00", "2024-05-01", "done"),
    ("O2", "C1", "Ink", "20.00", "01/02/2024", "completed"),  # 1 February, one day before the cutoff
    ("O3", "C2", "Pen", None, "2024-05-02", "Complete"),  # takes the median of 10 and 30
    ("O4", "C3", "Pen", "30.00", "05-01-2024", "refunded"),
    ("O5", "C9", "Gum", "$5", "2024-01-10", "canceled"),  # nobody else bought Gum, so no amount
    ("O6", None, "Ink", "40", "soon", "shipped"),
    (None, None, "Pen", "1000", "2024-06-01", "done"),  # no id at all: dropped before anything else
    (None, "C2", "Ink", "NA", "2024-01-31", "done"),  # takes the median of 20 and 40
]
CUSTOMERS = [
    ("C1", " Ann ", "ANN@x.org", "North", "2023-01-05"),
    ("C1", "Ann", "ann@x.org", " South ", "2023-03-05"),
    ("C2", "", "bad", None, "26-Feb-2023"),
    ("C3", "Cy", None, "NA", "soon"),
]
PRODUCTS = [("P1", "Pen", "Office", 1.0), ("P2", "Ink", "Art", 2.0), ("P3", "Cap", None, None)]

RESULTS = {
    "recent_completed_orders": {
        ("O1", "C1", "Pen", 10.0, dt.date(2024, 5, 1), "completed", "2024-05"),
        ("O3", "C2", "Pen", 20.0, dt.date(2024, 5, 2), "completed", "2024-05"),
    },
    "ordering_customer_ids": {("C1", True), ("C2", True), ("C3", True), ("C9", False)},
    "kpi_summary": {(7, 3, 80.0, 3)},
    "category_order_share": {("Art", 1, 1 / 3), ("Office", 2, 2 / 3)},
    "run_summary": {(dt.date(2024, 5, 2), dt.date(2024, 2, 2), 3, 1, 2, 2)},
    "top_customers_display": {(1, "C1", "Ann", "South", "$30.00", "Active")},
    "region_display": {("South", "1", "2", "$30.00", "$30.00"), ("Unknown", "2", "2", "$80.00", "$40.00")},
    "category_display": {("Art", "$50.00", "$25.00", "1"), ("Office", "$30.00", "$15.00", "2")},
    "unparseable_values": {
        ("raw_orders", "order_date", "O6", "soon"), ("raw_orders", "amount", "O5", "$5"), ("raw_customers", "signup_date", "C3", "soon"),
    },
    "order_cleaning_report": {
        ("rows_before", 8), ("keyless_dropped", 1), ("rows_after", 7), ("amounts_null_before_fill", 3), ("amounts_null_after_fill", 1),
        ("null_before_order_id", 2), ("null_before_customer_id", 2), ("null_before_product", 0), ("null_before_amount", 2),
        ("null_before_order_date", 0), ("null_before_status", 0), ("null_after_order_id", 1), ("null_after_customer_id", 1),
        ("null_after_product", 0), ("null_after_amount", 1), ("null_after_order_date", 1), ("null_after_status", 0),
    },
    "customer_cleaning_report": {
        ("rows_before", 4), ("rows_after", 3), ("duplicates_removed", 1), ("invalid_emails", 2),
        ("null_before_customer_id", 0), ("null_before_name", 1), ("null_before_email", 1), ("null_before_region", 2), ("null_before_signup_date", 0),
        ("null_after_customer_id", 0), ("null_after_name", 1), ("null_after_email", 1), ("null_after_region", 0), ("null_after_signup_date", 1),
    },
    "null_profile": {
        *(("raw_orders", c, n, 8) for c, n in {"order_id": 2, "customer_id": 2, "product": 0, "amount": 2, "order_date": 0, "status": 0, "received_at": 0}.items()),
        *(("raw_customers", c, n, 4) for c, n in {"customer_id": 0, "name": 1, "email": 1, "region": 2, "signup_date": 0, "received_at": 0}.items()),
        *(("products", c, n, 3) for c, n in {"product_id": 0, "product_name": 0, "category": 1, "unit_price": 1}.items()),
    },
}


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    for name, table in {"raw_orders": raw_orders(spark, ORDERS), "raw_customers": raw_customers(spark, CUSTOMERS), "products": products(spark, PRODUCTS)}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", RESULTS)
def test_report(spark, feed, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, feed).collect()]
    assert set(rows) == RESULTS[name] and len(rows) == len(RESULTS[name])


def test_missing_names_and_amounts_are_labelled(spark):
    top = spark.createDataFrame(
        [("C1", None, None, 1234567.5, True), ("C2", "Bo", "East", 0.125, False)],
        "customer_id string, name string, region string, total_spend double, churned boolean",
    )
    assert {tuple(r) for r in views.top_customers_display(top).collect()} == {
        (1, "C1", "—", "—", "$1,234,567.50", "Churned"), (2, "C2", "Bo", "East", "$0.13", "Active"),
    }
    categories = spark.createDataFrame([(None, None, 2.005, 1234)], "category string, total_revenue double, avg_order_value double, num_orders long")
    assert [tuple(r) for r in views.category_display(categories).collect()] == [("Unknown", "—", "$2.01", "1,234")]
    regions = spark.createDataFrame(
        [(None, 0, 1000, None, None)], "region string, num_customers long, num_orders long, total_revenue double, avg_revenue_per_customer double"
    )
    assert [tuple(r) for r in views.region_display(regions).collect()] == [("Unknown", "0", "1,000", "—", "—")]
