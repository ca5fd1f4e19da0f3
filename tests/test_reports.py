import datetime as dt

from helpers import products, raw_customers, raw_orders
from ordersmith.plans import cleaning, enrich, reports, views

CUSTOMERS = [
    ("C1", "Ann", "ann@x.com", "North", "2020-01-01"),
    ("C2", "Bob", "bob@x.com", "South", "2020-01-01"),
    ("C3", None, "nobody@x.com", "East", "2020-01-01"),
    ("C4", "Dee", "dee@x.com", "West", "2020-01-01"),
]
CATALOG = [
    ("P1", "Lamp", "Home", 10.0),
    ("P2", "Vase", "Home", 20.0),
    ("P3", "Vase", "Decor", 20.0),
    ("P4", "Rug", None, 30.0),
]


def build(spark, order_rows):
    orders = cleaning.clean_orders(raw_orders(spark, order_rows))
    customers = cleaning.clean_customers(raw_customers(spark, CUSTOMERS))
    catalog = products(spark, CATALOG)
    return orders, customers, catalog, enrich.enriched_orders(orders, customers, catalog)


def test_joins_keep_every_order_and_null_keys_never_match(spark):
    orders, customers, catalog, enriched = build(
        spark,
        [
            ("O1", "C1", "Lamp", "10", "2024-01-01", "completed"),
            ("O2", None, "Lamp", "10", "2024-01-01", "completed"),
            ("O3", "C9", "Vase", "20", "2024-01-01", "completed"),
            ("O4", "C2", None, "5", "2024-01-01", "completed"),
            ("O5", "C2", "lamp", "5", "2024-01-01", "completed"),
        ],
    )
    rows = enriched.collect()
    assert len(rows) == 6  # O3 names a product listed twice
    by_order = {}
    for r in rows:
        by_order.setdefault(r["order_id"], []).append(r)
    assert by_order["O2"][0]["name"] is None
    assert {r["category"] for r in by_order["O3"]} == {"Home", "Decor"}
    assert by_order["O4"][0]["product_id"] is None
    assert by_order["O5"][0]["product_id"] is None


def test_four_reports(spark):
    _, _, _, enriched = build(
        spark,
        [
            ("O1", "C1", "Lamp", "10.005", "2024-01-10", "completed"),
            ("O2", "C1", "Lamp", "20", "2024-02-10", "completed"),
            ("O3", "C2", "Vase", "30", "2024-02-11", "completed"),
            ("O4", "C2", "Lamp", "40", None, "completed"),
            ("O5", "C4", "Lamp", "50", "2024-02-12", "refunded"),
            ("O6", "C9", "Lamp", "60", "2024-03-01", "completed"),
            (None, "C1", "Lamp", "70", "2024-03-02", "completed"),
        ],
    )
    monthly = [tuple(r) for r in reports.monthly_revenue(enriched).collect()]
    assert monthly == [("2024-01", 10.005), ("2024-02", 80.0), ("2024-03", 130.0)]

    top = [r.asDict() for r in reports.top_customers(enriched).collect()]
    assert [r["customer_id"] for r in top] == ["C1", "C2"]
    assert top[0]["total_spend"] == 100.005
    assert top[1]["total_spend"] == 100.0  # the undated order counts

    cats = [tuple(r) for r in reports.category_performance(enriched).collect()]
    assert cats[0][0] == "Home"
    home = dict((r[0], r) for r in cats)["Home"]
    assert home[3] == 5  # the order without an id is summed but not counted

    regions = {r["region"]: r.asDict() for r in reports.regional_analysis(enriched).collect()}
    assert regions["West"]["total_revenue"] == 50.0  # refunded orders count here
    assert "Unknown" not in regions


def test_all_null_amounts_give_zero_sum_and_null_mean(spark):
    _, _, _, enriched = build(spark, [("O1", "C1", "Rug", None, "2024-01-01", "completed")])
    assert [tuple(r) for r in reports.monthly_revenue(enriched).collect()] == [("2024-01", 0.0)]
    assert reports.category_performance(enriched).count() == 0  # null category is dropped


def test_churn_anchor_is_latest_order_of_any_status(spark):
    _, _, _, enriched = build(
        spark,
        [
            ("O1", "C1", "Lamp", "10", "2024-01-01", "completed"),
            ("O2", "C2", "Lamp", "10", "2023-12-31", "completed"),
            ("O3", "C4", "Lamp", "10", "2024-03-31", "cancelled"),
        ],
    )
    # latest = 2024-03-31, cutoff = 2024-01-01: C1 is exactly on it, C2 one day before
    flags = {r["customer_id"]: r["churned"] for r in reports.top_customers(enriched).collect()}
    assert flags == {"C1": False, "C2": True}
    cut = reports.churn_cutoff(enriched).collect()[0]
    assert cut["latest_order_date"] == dt.date(2024, 3, 31) and cut["churn_cutoff"] == dt.date(2024, 1, 1)


def test_top_k_keeps_the_true_count_and_breaks_ties_by_id(spark):
    rows = [(f"O{i}", f"C{i}", "Lamp", "10", "2024-01-01", "completed") for i in range(12)]
    orders = cleaning.clean_orders(raw_orders(spark, rows))
    customers = cleaning.clean_customers(
        raw_customers(spark, [(f"C{i}", f"N{i}", None, "North", "2020-01-01") for i in range(12)])
    )
    enriched = enrich.enriched_orders(orders, customers, products(spark, CATALOG))
    top = [r["customer_id"] for r in reports.top_customers(enriched).collect()]
    assert top == sorted(f"C{i}" for i in range(12))[:10]


def test_search_is_literal_and_range_is_idempotent(spark):
    top = spark.createDataFrame(
        [("C1", "Ann 100%", "North", 5.0, False), ("C2", "Bob", "Sou_th", 4.0, True), ("C3", None, "East", 3.0, True)],
        "customer_id string, name string, region string, total_spend double, churned boolean",
    )
    assert [r["customer_id"] for r in views.customer_search(top, "%").collect()] == ["C1"]
    assert [r["customer_id"] for r in views.customer_search(top, "_").collect()] == ["C2"]
    assert [r["customer_id"] for r in views.customer_search(top, "EAST").collect()] == ["C3"]
    assert views.customer_search(top, "").count() == 3
    ranks = [(r["rank"], r["customer_id"]) for r in views.customer_rank(top, "o").collect()]
    assert ranks == [(1, "C1"), (2, "C2")]
    months = spark.createDataFrame([("2022-12", 1.0), ("2023-01", 2.0), ("2024-12", 3.0), ("2025-01", 4.0)], "order_year_month string, total_revenue double")
    once = views.revenue_month_range(months)
    twice = views.revenue_month_range(once)
    assert [r[0] for r in once.collect()] == ["2023-01", "2024-12"] == [r[0] for r in twice.collect()]
    assert views.revenue_month_range(months, "", None).count() == 4
