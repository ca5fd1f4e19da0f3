"""Published runs of the batch: whole, readable by day, and unharmed by broken ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersmith import jobs
from ordersmith.plans import batch, staging, versions
from helpers import products, raw_customers, raw_orders

DAY, NEXT = dt.date(2024, 12, 31), dt.date(2025, 12, 31)


def inputs(spark, amounts):
    orders = [(f"O{i}", "C1", "Pen", a, "2024-05-01", "done") for i, a in enumerate(amounts)]
    return raw_orders(spark, orders), raw_customers(spark, [("C1", "Ann", "a@b.c", "North", "2023-01-01")]), products(spark, [("P1", "Pen", "Office", 1.0)])


def revenue(spark, root, day=None):
    return [tuple(r) for r in versions.published_report(spark, root, "monthly_revenue", day).collect()]


def test_a_broken_run_leaves_the_version_before_and_is_resumed(spark, scratch, monkeypatch):
    with pytest.raises(versions.NotPublishedError):
        versions.published_report(spark, scratch, "monthly_revenue")
    versions.publish_run(spark, scratch, DAY, *inputs(spark, ["1", "2"]))
    assert revenue(spark, scratch) == [("2024-05", 3.0)]

    cleaned, joined = [], batch.enriched_orders
    stage = batch.stage_orders
    monkeypatch.setattr(batch, "stage_orders", lambda *a: cleaned.append(1) or stage(*a))

    def break_off(*_):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(batch, "enriched_orders", break_off)
    with pytest.raises(RuntimeError):
        versions.publish_run(spark, scratch, NEXT, *inputs(spark, ["10", "20"]))
    assert revenue(spark, scratch) == [("2024-05", 3.0)]
    monkeypatch.setattr(batch, "enriched_orders", joined)
    versions.publish_run(spark, scratch, NEXT, *inputs(spark, ["10", "20"]))
    assert len(cleaned) == 1
    assert revenue(spark, scratch) == [("2024-05", 30.0)]
    assert revenue(spark, scratch, DAY) == [("2024-05", 3.0)]

    # A repeated run replaces its own day's version alone.
    versions.publish_run(spark, scratch, DAY, *inputs(spark, ["1", "2", "4"]))
    assert revenue(spark, scratch, DAY) == [("2024-05", 7.0)]
    assert revenue(spark, scratch) == [("2024-05", 30.0)]
    rows = sorted(tuple(r) for r in versions.revenue_by_run(spark, scratch).collect())
    assert rows == [(DAY, "2024-05", 7.0, None), (NEXT, "2024-05", 30.0, 7.0)]


def test_the_last_version_equals_the_batch_over_all_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.report_versions(spark, folder).collect()
    last = max(r["run_day"] for r in rows)
    assert {(r[1], r[2]) for r in rows if r["run_day"] == last} == {tuple(r) for r in jobs.monthly_revenue(spark, folder).collect()}
    known = {(r["run_day"], r["order_year_month"]): r["total_revenue"] for r in rows}
    days = sorted({r["run_day"] for r in rows})
    assert len(days) > 2
    for r in rows:
        at = days.index(r["run_day"])
        assert r["previous_revenue"] == (known.get((days[at - 1], r["order_year_month"])) if at else None)


def test_runs_share_parsed_rows_and_report_what_each_saw(spark, scratch, monkeypatch):
    year = lambda c: F.expr(f"timestamp_ntz'2023-06-01 00:00:00' + make_interval(cast(substr({c}, 2) as int) % 2)")
    # Made-up orders and customers with values that can't be read, received in two years in turn.
    orders = [("O1", "C1", "Pen", "x", "2024-05-01", "done"), ("O2", "C2", "Pen", "4", "soon", "done"), ("O3", None, "Pen", None, "2024-05-02", "done"), ("O4", "C1", "Pen", "8", "2024-05-03", "done")]
    orders = raw_orders(spark, orders).withColumn("received_at", year("order_id"))
    customers = raw_customers(spark, [("C1", "Ann", "a@b.c", "North", "2023-01-01"), ("C2", None, "b", None, "never"), ("C2", "Bo", "b", None, None)])
    customers = customers.withColumn("received_at", year("customer_id"))
    catalog = products(spark, [("P1", "Pen", "Office", 1.0)])
    for name, table in (("raw_orders", orders), ("raw_customers", customers), ("products", catalog)):
        table.write.parquet(f"{scratch}/{name}.parquet")

    parsed, parse = [], staging.parse_order_date
    monkeypatch.setattr(staging, "parse_order_date", lambda c: parsed.append(c) or parse(c))
    rows = jobs.report_versions(spark, scratch, f"{scratch}/versions").collect()
    assert len(parsed) == 1
    assert sorted(tuple(r) for r in rows) == [(dt.date(2023, 12, 31), "2024-05", 8.0, None), (DAY, "2024-05", 20.0, 8.0)]

    for run in versions.published_runs(spark, f"{scratch}/versions").collect():
        seen = F.col("received_at") <= F.lit(run["run_day"])
        alone = batch.run_all_reports(spark, orders.where(seen), customers.where(seen), catalog, f"{scratch}/alone-{run['run_day']}")
        for name in ("order_cleaning_report", "customer_cleaning_report", "unmatched_report"):
            shared, expected = (spark.read.option("header", True).csv(f"{folder}/{name}") for folder in (run["folder"], alone.folder))
            assert sorted(shared.collect()) == sorted(expected.collect())
        for name in ("orders_clean", "customers_clean", "rejects"):
            shared, expected = (spark.read.parquet(f"{folder}/{name}") for folder in (run["folder"], alone.folder))
            assert sorted(map(str, shared.collect())) == sorted(map(str, expected.collect()))
