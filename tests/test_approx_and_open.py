"""Queries without reference SQL, checked against brute force or an exact round trip."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from ordersmith import jobs
from ordersmith.plans import cleaning, enrich, reports


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _rank_ok(values, v, q):
    """True when ``v`` is one of ``values`` and its rank is within 1% of n from q * n."""
    values = sorted(values)
    n = len(values)
    if v not in values:
        return False
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    target = q * n
    slack = max(0.01 * n, 1)
    return lo - slack <= target <= hi + slack


def test_approx_medians_are_within_one_percent_of_rank(spark, sf):
    parsed = cleaning.parsed_orders(jobs._raw_orders(spark, sf))
    amounts = {}
    for r in parsed.where(F.col("product").isNotNull()).select("product", "amount").collect():
        amounts.setdefault(r[0], [])
        if r[1] is not None:
            amounts[r[0]].append(r[1])
    got = {r["product"]: r for r in jobs.approx_product_median_amounts(spark, sf).collect()}
    assert set(got) == set(amounts)
    for product, values in amounts.items():
        row = got[product]
        assert row["amounts"] == len(values)
        if not values:
            assert row["approx_median"] is None
        else:
            assert _rank_ok(values, row["approx_median"], 0.5)


def test_approx_quartiles_are_within_one_percent_of_rank(spark, sf):
    enriched = jobs._enriched(spark, sf)
    done = reports.completed(enriched).where(F.col("category").isNotNull() & F.col("amount").isNotNull())
    values = {}
    for r in done.select("category", "amount").collect():
        values.setdefault(r[0], []).append(r[1])
    rows = jobs.approx_amount_quantiles_by_category(spark, sf).collect()
    assert {r["category"] for r in rows} == set(values)
    for r in rows:
        v = values[r["category"]]
        assert r["amounts"] == len(v)
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _rank_ok(v, r[name], q)


def test_approx_distinct_customers_within_five_percent(spark, sf):
    exact = {r["region"]: r["num_customers"] for r in jobs.region_customer_counts(spark, sf).collect()}
    approx = {r["region"]: r["approx_customers"] for r in jobs.approx_region_customer_counts(spark, sf).collect()}
    assert set(exact) == set(approx)
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n


def test_guessed_order_dates_agree_with_the_fixed_formats(spark, sf):
    fixed = {r["raw_value"]: r["order_date"] for r in jobs.parse_order_dates(spark, sf).collect()}
    guessed = {r["raw_value"]: r for r in jobs.guess_order_dates(spark, sf).collect()}
    assert set(fixed) == set(guessed)
    for raw, day in fixed.items():
        g = guessed[raw]
        if g["method"] == "fixed":
            assert g["order_date"] == day
        if day is None:
            assert g["method"] in (None, "guessed")
    # two-digit years are read month first as 20yy by the guesser
    assert guessed.get("5/6/24") is None or guessed["5/6/24"]["order_date"] == dt.date(2024, 5, 6)


def test_json_records_round_trip_to_the_report(spark, sf):
    top = {r["customer_id"]: r.asDict() for r in jobs.top_customers(spark, sf).collect()}
    records = jobs.report_json_records(spark, sf).collect()
    assert len(records) == len(top)
    for r in records:
        obj = json.loads(r["record"])
        assert list(obj) == ["customer_id", "name", "region", "total_spend", "churned"]
        want = top[r["customer_id"]]
        for k, v in obj.items():
            if isinstance(v, float):
                assert math.isclose(v, want[k], rel_tol=0, abs_tol=0)
            else:
                assert v == want[k]


def test_partitioned_clean_orders_match_each_month(spark, sf):
    counts = {r["order_year_month"]: r["rows"] for r in jobs.orders_clean_by_month(spark, sf).collect()}
    clean = cleaning.clean_orders(jobs._raw_orders(spark, sf))
    assert sum(counts.values()) == clean.count()
    want = {r[0]: r[1] for r in clean.groupBy("order_year_month").count().collect()}
    assert counts == want
