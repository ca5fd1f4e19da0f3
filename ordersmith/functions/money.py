"""Money aggregation, rounding and display text.

Sums are taken in decimals with ten places, so a total does not depend on how rows are
partitioned or in which order partial sums are merged. Values of 1e18 and more, which no
such decimal holds, are summed as doubles and added on, so no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import as_col

EXACT_TYPE = "decimal(28,10)"
EXACT_LIMIT = 1e18
EM_DASH = "—"


def money_sum(c: Column | str) -> Column:
    """Sum of a money column with null as 0; 0 for an empty or all-null group."""
    x = as_col(c)
    small = F.when(F.abs(x) < F.lit(EXACT_LIMIT), x.cast(EXACT_TYPE))
    large = F.when(F.abs(x) >= F.lit(EXACT_LIMIT), x)
    return F.coalesce(F.sum(small).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(large), F.lit(0.0))


def money_mean(c: Column | str) -> Column:
    """Mean of the non-null values, null when there are none."""
    x = as_col(c)
    return F.try_divide(money_sum(x), F.count(x).cast("double"))


def round2(c: Column | str) -> Column:
    """Round to cents with halves to even on the scaled value: ``rint(x * 100) / 100``."""
    return F.rint(as_col(c) * F.lit(100.0)) / F.lit(100.0)


def money_text(c: Column | str, null_label: str = EM_DASH) -> Column:
    """``$1,234.50``: cents rounded half away from zero, comma thousands separators, two
    decimals; ``null_label`` when null."""
    x = as_col(c)
    return F.coalesce(F.concat(F.lit("$"), F.format_number(F.round(x, 2), 2)), F.lit(null_label))


def whole_money_text(c: Column | str, null_label: str = EM_DASH) -> Column:
    """``$12,345``: rounded to a whole amount half away from zero, comma separators."""
    x = as_col(c)
    return F.coalesce(F.concat(F.lit("$"), F.format_number(F.round(x, 0), 0)), F.lit(null_label))


def count_text(c: Column | str, null_label: str = EM_DASH) -> Column:
    """``1,234``: a count with comma thousands separators."""
    return F.coalesce(F.format_number(as_col(c), 0), F.lit(null_label))
