"""Days in any written form, against literal rows and a general date parser."""

import datetime as dt
import warnings

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordersmith import jobs
from ordersmith.functions.dates import guess_date

#: Written forms and the day each names; made up for the test.
FORMS = {
    "3rd March 2024": (2024, 3, 3),
    "the 21st of March, 2024": (2024, 3, 21),
    "Sunday, March 3, 2024": (2024, 3, 3),
    "Sun, 03 Mar 2024": (2024, 3, 3),
    "2024-03-03T10:00:00Z": (2024, 3, 3),
    "2024-03-03T10:00:00.250+02:00": (2024, 3, 3),
    "2024/3/3 7:05": (2024, 3, 3),
    "13.4.2024": (2024, 4, 13),
    "4.13.24": (2024, 4, 13),
    "5/6/24 14:30": (2024, 5, 6),
    "5/6/2024 2:30 PM": (2024, 5, 6),
    "23/6/2024 at 3pm": (2024, 6, 23),
    "March 2024": (2024, 3, 1),
    "2024-03": (2024, 3, 1),
    "03/2024": (2024, 3, 1),
    "2024 Mar 5": (2024, 3, 5),
    "5-MAR-24": (2024, 3, 5),
    "5 sept 99": (1999, 9, 5),
    "sep 5 2024": (2024, 9, 5),
    "20240305": (2024, 3, 5),
    "  May 5, 2024\t": (2024, 5, 5),
    "29 February 2024": (2024, 2, 29),
    # Not a day.
    "30 February 2024": None,
    "29.2.2023": None,
    "13/13/2024": None,
    "2024-13-05": None,
    "5 March": None,
    "2024": None,
    "soon": None,
    "March March 5 2024": None,
    "May 5 2024 or later": None,
    "1 2 3 4": None,
    "5/6/24 25:61": None,
    "99999999999/1/2024": None,
    "": None,
    None: None,
}


def test_written_forms(spark):
    df = spark.createDataFrame([(t,) for t in FORMS], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", guess_date("t").alias("d")).collect()}
    assert got == {t: d and dt.date(*d) for t, d in FORMS.items()}


def test_ambiguous_numbers_can_be_read_day_first(spark):
    df = spark.createDataFrame([("3/4/2024",), ("3/14/2024",), ("14/3/2024",), ("2024/3/4",)], "t string")
    both = df.select(guess_date("t").alias("m"), guess_date("t", day_first=True).alias("d")).collect()
    day = lambda m, d: dt.date(2024, m, d)
    assert [tuple(r) for r in both] == [(day(3, 4), day(4, 3)), (day(3, 14), day(3, 14)), (day(3, 14), day(3, 14)), (day(3, 4), day(3, 4))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hand_written_slips_read_as_by_a_general_parser(spark, data_root, folder):
    slips = spark.read.parquet(f"{data_root}/{folder}/order_slips.parquet")
    rows = slips.select(F.col("order_date").alias("t"), *jobs.written_day("order_date")).collect()
    assert sum(r["method"] == "guessed" for r in rows) > 100

    def parsed(text):
        try:
            day = pd.to_datetime(text)
        except ValueError:
            return None
        return None if pd.isna(day) else day.date()

    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        assert [r for r in rows if r["method"] != "fixed" and parsed(r["t"]) != r["order_date"]] == []
