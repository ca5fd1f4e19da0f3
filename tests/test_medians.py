"""Exact medians and imputation against plain ones, with groups that hold most rows."""

import random
import statistics

from pyspark.sql import functions as F

from ordersmith.operators import exact_group_median, impute_group_median
from ordersmith.operators.median import SPREAD, _range


def test_medians_of_many_distinct_and_odd_values(spark):
    rng = random.Random(4)
    groups = {
        "hot": [round(rng.lognormvariate(4, 2), 2) for _ in range(20_001)],
        "even": [1.0, 2.0, 1000.0, 2000.0],
        "far apart": [-1e300, -5.0, 7.0, 1e300],
        "equal": [3.25] * 10,
        "around zero": [-0.01, 0.0, 0.01, -0.02, 0.0],
        "one": [9.99],
        "with nulls": [None, 4.0, None, 6.0],
        "only nulls": [None, None],
        None: [1.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    rng.shuffle(rows)
    got = {r[0]: (r[1], r[2]) for r in exact_group_median(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    plain = {g: [v for v in vs if v is not None] for g, vs in groups.items() if g}
    assert got == {g: (statistics.median(vs) if vs else None, len(vs)) for g, vs in plain.items()}


def test_ranges_keep_the_order_of_values(spark):
    values = sorted([-float("inf"), -1e308, -3.0, -0.004, 0.0, 0.004, 1.0, 1.004, 99.99, 100.0, 101.5, 1e308, float("inf")])
    df = spark.createDataFrame([(v,) for v in [*values, float("nan")]], "v double").select(_range(F.col("v")).alias("r"))
    ranges = [r["r"] for r in df.collect()]
    assert ranges == sorted(ranges) and len(set(ranges)) > 9


def test_missing_values_of_one_group_are_dealt_over_tasks(spark):
    rows = [(i, "hot", None if i % 2 else float(i)) for i in range(4000)] + [(-1, "none", None), (-2, None, None), (-3, "hot", None), (-3, "hot", None)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    filled = impute_group_median(df, "g", "v", parsed_col="before", flag_col="filled")
    got = filled.collect()
    assert len(got) == len(rows)
    assert {r["v"] for r in got if r["filled"]} == {1999.0}
    assert [r["v"] for r in got if r["g"] != "hot"] == [None, None]
    parts = df.where("v is null and g = 'hot'").groupBy(F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD))).count().collect()
    assert len(parts) == SPREAD and max(r["count"] for r in parts) < 300
