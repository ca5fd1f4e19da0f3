"""Amounts written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import as_col, strip

# A plain decimal number: optional sign, digits with at most one decimal point, optional
# exponent. Thousands separators, currency signs and words are rejected.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_amount(c: Column | str) -> Column:
    """Stripped text read as a DOUBLE; anything that is not a plain finite number is null."""
    s = strip(as_col(c))
    x = F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
    return F.when(F.abs(x) < F.lit(float("inf")), x)
