"""Date parsing with ordered format lists.

Each format is tried only on text whose shape can match it (a cheap regular expression
guard), so rows do not pay for a failed parse per format. The first format that parses the
whole text wins; impossible dates such as 31/02/2024 fail that format and the next one is
tried. Month names are English and matched in any case. Four-digit years are required.
``guess_date`` reads any other written form.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import as_col, strip

_MON = r"[A-Za-z]{3}"

# Shape guard for every supported format: the regular expression that text must fully match
# before the format is tried.
FORMAT_SHAPES = {
    "yyyy-M-d": r"^\d{4}-\d{1,2}-\d{1,2}$",
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "M/d/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "M-d-yyyy": r"^\d{1,2}-\d{1,2}-\d{4}$",
    "d-M-yyyy": r"^\d{1,2}-\d{1,2}-\d{4}$",
    "d-MMM-yyyy": r"^\d{1,2}-" + _MON + r"-\d{4}$",
    "yyyy/M/d": r"^\d{4}/\d{1,2}/\d{1,2}$",
    "yyyyMMdd": r"^\d{8}$",
    "MMM d, yyyy": r"^" + _MON + r" \d{1,2}, \d{4}$",
    "d MMM yyyy": r"^\d{1,2} " + _MON + r" \d{4}$",
    "yyyy-M-d H:m:s": r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$",
    "yyyy-M-d'T'H:m:s": r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}$",
}

# Formats shared by both lists, tried after the leading ones.
_SHARED_TAIL = (
    "d-MMM-yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
    "MMM d, yyyy",
    "d MMM yyyy",
    "yyyy-M-d H:m:s",
    "yyyy-M-d'T'H:m:s",
)

# Order dates: the separator decides, slashes are day first and dashes month first.
ORDER_DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "M-d-yyyy", "M/d/yyyy", "d-M-yyyy") + _SHARED_TAIL

# Sign-up dates: month first whenever the text is ambiguous.
SIGNUP_DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "M-d-yyyy", "d/M/yyyy", "d-M-yyyy") + _SHARED_TAIL


_MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"
_MONTH_NAME = (
    r"\b(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sept?(?:ember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)\b"
)
_WEEKDAY = r"\b(?:mon(?:day)?|tue(?:s(?:day)?)?|wed(?:nesday)?|thu(?:rs(?:day)?)?|fri(?:day)?|sat(?:urday)?|sun(?:day)?)\b"
#: A time of day with what may follow it: seconds, half of the day, zone.
_TIME = (
    r"(?:\bt|(?<=[0-9])t|\b)(?:[01]?[0-9]|2[0-3])(?::[0-5][0-9](?::[0-5][0-9](?:[.,][0-9]+)?)?(?: ?[ap]\.?m\b\.?)?| ?[ap]\.?m\b\.?)"
    r"(?: ?(?:z|utc|gmt|[+-][0-9]{2}:?[0-9]{2})(?![a-z0-9]))?"
)


def _shape(fmt: str) -> str:
    if fmt not in FORMAT_SHAPES:
        raise ValueError(f"no shape guard for date format {fmt!r}")
    return FORMAT_SHAPES[fmt]


def parse_with_formats(c: Column | str, formats: tuple[str, ...], to: str = "date") -> Column:
    """Strip the text and parse it with the first of ``formats`` that matches the whole text.

    ``to`` is ``"date"`` (time of day dropped) or ``"timestamp"`` (time of day kept)."""
    s = strip(as_col(c))
    parse = "try_to_date" if to == "date" else "try_to_timestamp"
    attempts = [
        F.when(s.rlike(_shape(fmt)), F.call_function(parse, s, F.lit(fmt))) for fmt in formats
    ]
    return F.coalesce(*attempts)


def parse_order_date(c: Column | str, formats: tuple[str, ...] = ORDER_DATE_FORMATS) -> Column:
    """Order date as a DATE, null when no format matches."""
    return parse_with_formats(c, formats, to="date")


def parse_signup_ts(c: Column | str, formats: tuple[str, ...] = SIGNUP_DATE_FORMATS) -> Column:
    """Sign-up time as a TIMESTAMP (time of day kept for ordering), null when no format matches."""
    return parse_with_formats(c, formats, to="timestamp")


def guess_date(c: Column | str, day_first: bool = False) -> Column:
    """The day that a text names in any common written form; null if it names none.

    The text is taken apart into month names, weekdays, ordinals, a time of day and numbers, and the
    numbers become year, month and day by their range and order:

    * four digits are the year, eight are year, month and day;
    * a month named in letters leaves day and year, in this order unless one has four digits;
    * three numbers are year, month and day if the first is a year, else month, day and year, or day
      first if the first exceeds 12 or ``day_first`` is set;
    * a month without a day is its first day, and two-digit years lie between 1970 and 2069.

    A day without a year, a year alone, impossible days and texts with other words are null."""
    text = F.lower(strip(as_col(c)))
    text = F.regexp_replace(text, _TIME, " ")
    text = F.regexp_replace(text, r"(?<=[0-9])(?:st|nd|rd|th)\b|" + _WEEKDAY + r"|\b(?:of|the|on|at)\b", " ")

    def fields(text: Column) -> Column:
        name = F.regexp_extract(text, _MONTH_NAME, 0)
        rest = F.regexp_replace(text, _MONTH_NAME, " ")
        # Only numbers and signs between them may be left, and one month name at most.
        plain = rest.rlike(r"^[\s.,/'-]*(?:[0-9]+[\s.,/'-]*){1,3}$") & (F.regexp_count(text, F.lit(_MONTH_NAME)) <= 1)
        named = F.when(name != "", (F.call_function("locate", F.left(name, F.lit(3)), F.lit(_MONTHS)) + 2) / 3)
        return F.when(plain, F.struct(named.cast("int").alias("month"), F.regexp_extract_all(rest, F.lit("[0-9]+"), F.lit(0)).alias("n")))

    def day(x: Column) -> Column:
        month, n = x["month"], x["n"]
        size, number = F.size(n), lambda i: F.get(n, F.lit(i)).try_cast("int")
        is_year = lambda i: F.length(F.get(n, F.lit(i))) == 4

        def date(year: Column, month: Column, day: Column) -> Column:
            full = F.when(year >= 100, year).when(year >= 70, year + 1900).otherwise(year + 2000)
            return F.call_function("try_to_date", F.format_string("%04d-%02d-%02d", full, month, day), F.lit("yyyy-MM-dd"))

        first = F.lit(1)
        day_leads = (number(0) > 12) | (F.lit(day_first) & (number(1) <= 12))
        return (
            F.when(month.isNotNull() & (size == 2) & is_year(0), date(number(0), month, number(1)))
            .when(month.isNotNull() & (size == 2), date(number(1), month, number(0)))
            .when(month.isNotNull() & (size == 1) & is_year(0), date(number(0), month, first))
            .when(month.isNotNull(), None)
            .when((size == 1) & (F.length(n[0]) == 8), F.call_function("try_to_date", n[0], F.lit("yyyyMMdd")))
            .when((size == 2) & is_year(0), date(number(0), number(1), first))
            .when((size == 2) & is_year(1), date(number(1), number(0), first))
            .when((size == 3) & (is_year(0) | (number(0) > 31)), date(number(0), number(1), number(2)))
            .when((size == 3) & day_leads, date(number(2), number(1), number(0)))
            .when(size == 3, date(number(2), number(0), number(1)))
        )

    return _once(_once(text, fields), day)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` month bucket of a date; null stays null."""
    return F.date_format(as_col(c), "yyyy-MM")
