import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersmith.functions import (
    count_text,
    is_valid_email,
    money_text,
    normalize_email,
    normalize_status,
    null_tokens_to_null,
    parse_amount,
    parse_order_date,
    parse_signup_ts,
    round2,
    strip,
    strip_to_null,
    whole_money_text,
)


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("token", ["", "NA", "N/A", "n/a", "NaN", "null", "NULL", "None", "<NA>", "#N/A"])
def test_null_tokens_become_null(spark, token):
    assert one(spark, token, null_tokens_to_null) is None


@pytest.mark.parametrize("text", [" NA", "na", "North", "NA "])
def test_other_text_is_kept_byte_for_byte(spark, text):
    assert one(spark, text, null_tokens_to_null) == text


def test_strip_handles_tabs_and_no_break_spaces(spark):
    assert one(spark, "\t Ana Lee  　", strip) == "Ana Lee"
    assert one(spark, " \t  ", strip_to_null) is None
    assert one(spark, None, strip) is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-04-03", dt.date(2024, 4, 3)),
        ("03/04/2024", dt.date(2024, 4, 3)),
        ("03-04-2024", dt.date(2024, 3, 4)),
        ("05/15/2024", dt.date(2024, 5, 15)),
        ("13-05-2024", dt.date(2024, 5, 13)),
        ("31/02/2024", None),
        ("5/6/24", None),
        ("invalid-date", None),
        (" 2024-04-03 ", dt.date(2024, 4, 3)),
        ("20240403", dt.date(2024, 4, 3)),
        ("2024/4/3", dt.date(2024, 4, 3)),
        ("APR 03, 2024", dt.date(2024, 4, 3)),
        ("3 apr 2024", dt.date(2024, 4, 3)),
        ("03-Apr-2024", dt.date(2024, 4, 3)),
        ("2024-04-03 23:59:59", dt.date(2024, 4, 3)),
        ("2024-04-03T01:02:03", dt.date(2024, 4, 3)),
        ("0000-00-00", None),
        ("2024-13-45", None),
        (None, None),
    ],
)
def test_order_dates_separator_decides(spark, text, expected):
    assert one(spark, text, parse_order_date) == expected


def test_signup_dates_are_month_first_and_keep_time(spark):
    assert one(spark, "03/04/2024", parse_signup_ts) == dt.datetime(2024, 3, 4)
    assert one(spark, "2024-03-04 10:11:12", parse_signup_ts) == dt.datetime(2024, 3, 4, 10, 11, 12)
    assert one(spark, "26-Feb-2021", parse_signup_ts) == dt.datetime(2021, 2, 26)
    assert one(spark, "31/12/2020", parse_signup_ts) == dt.datetime(2020, 12, 31)
    assert one(spark, "TBD", parse_signup_ts) is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("202.32", 202.32),
        (" 19.99 ", 19.99),
        (" 45.5\t", 45.5),
        ("-3", -3.0),
        ("1e3", 1000.0),
        (".5", 0.5),
        ("12,50", None),
        ("$45.00", None),
        ("oops", None),
        ("1.2.3", None),
        ("NaN", None),
        ("Infinity", None),
        ("1e999", None),
        ("", None),
        (None, None),
    ],
)
def test_amounts_must_be_plain_numbers(spark, text, expected):
    assert one(spark, text, parse_amount) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("done", "completed"),
        (" Complete ", "completed"),
        ("COMPLETED", "completed"),
        ("canceled", "cancelled"),
        ("CANCELLED", "cancelled"),
        ("Refunded", "refunded"),
        (" pending", "pending"),
        ("shipped", "pending"),
        ("on-hold", "pending"),
        ("", "pending"),
        (None, "pending"),
    ],
)
def test_status_spellings(spark, text, expected):
    assert one(spark, text, normalize_status) == expected


@pytest.mark.parametrize(
    "rule,email,valid",
    [
        ("a dot with text on both sides after the at sign", "q@r.s", True),
        ("text before the dot is missing", "q@.s", False),
        ("text after the dot is missing", "q@r.", False),
        ("one dot with text around it is enough", "q@r..s", True),
        ("a second at sign", "q@r@s.t", False),
        ("a dot before the at sign doesn't count", "q.r@s", False),
        ("nothing before the at sign", "\t@r.s", False),
        ("inner spaces and accents are allowed", "q ü@ré s.t", True),
        ("null", None, False),
    ],
)
def test_email_validity(spark, rule, email, valid):
    assert one(spark, email, is_valid_email) is valid, rule


def test_email_normalization(spark):
    assert one(spark, "  Ana.Lee@Example.COM ", normalize_email) == "ana.lee@example.com"
    assert one(spark, None, normalize_email) is None


@pytest.mark.parametrize("x,expected", [(0.125, 0.12), (1.015, 1.01), (8.345, 8.35), (2.5, 2.5), (None, None)])
def test_round_to_cents_halves_to_even_on_scaled_value(spark, x, expected):
    assert one(spark, x, round2, "double") == expected


def test_display_text(spark):
    assert one(spark, 1234.5, money_text, "double") == "$1,234.50"
    assert one(spark, 1.005, money_text, "double") == "$1.01"
    assert one(spark, None, money_text, "double") == "—"
    assert one(spark, 12345.5, whole_money_text, "double") == "$12,346"
    assert one(spark, 1234567, count_text, "bigint") == "1,234,567"
