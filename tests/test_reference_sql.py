"""Each query equals its DuckDB reference SQL on the small and the odd tables."""

import datetime as dt
import math

import duckdb
import pytest

from ordersmith import jobs
from ordersmith.plans.reference_sql import available, reference_sql

SETS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for name in SETS:
        con = duckdb.connect()
        for t in ["raw_orders", "raw_customers", "products"]:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{name}/{t}.parquet')")
        cons[name] = con
    return cons


QUERIES = [q for q in available() if hasattr(jobs, q)]


@pytest.mark.parametrize("data_set", SETS)
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, duck, data_root, data_set, query):
    want = _sorted(duck[data_set].execute(reference_sql(query)).fetchall())
    got = _sorted(getattr(jobs, query)(spark, f"{data_root}/{data_set}").collect())
    assert got == want


def test_ordered_reports_come_in_order(spark, data_root):
    d = f"{data_root}/sf0.001"
    months = [r[0] for r in jobs.monthly_revenue(spark, d).collect()]
    assert months == sorted(months)
    spend = [r["total_spend"] for r in jobs.top_customers(spark, d).collect()]
    assert spend == sorted(spend, reverse=True)
    regions = [r[0] for r in jobs.regional_analysis(spark, d).collect()]
    assert regions == sorted(regions)
