"""Email normalization and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import as_col, strip

# Exactly one @, text before it, and after it a part with a dot that has text on both sides.
EMAIL_SHAPE = r"^[^@]+@[^@]+\.[^@]+$"


def normalize_email(c: Column | str) -> Column:
    """Stripped and lower-cased; null stays null."""
    return F.lower(strip(as_col(c)))


def is_valid_email(c: Column | str) -> Column:
    """True for a well-formed address; null or empty is false. Case does not matter."""
    return F.coalesce(strip(as_col(c)).rlike(EMAIL_SHAPE), F.lit(False))
