"""Plan checks: no Python evaluation, pruned and filtered scans, map-side work before shuffles."""

import pytest

from ordersmith import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", ["enriched_orders", "customer_order_summary", "monthly_revenue_by_region", "product_performance"])
def test_no_python_evaluation(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, sf):
    text = plan(jobs.product_median_amounts(spark, sf))
    assert "ReadSchema: struct<order_id:string,customer_id:string,product:string,amount:string>" in text


def test_dedup_limits_before_the_shuffle(spark, sf):
    df = jobs.latest_customer_rows(spark, sf)
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_medians_are_pre_aggregated(spark, sf):
    text = plan(jobs.product_median_amounts(spark, sf))
    assert text.count("HashAggregate") >= 2
