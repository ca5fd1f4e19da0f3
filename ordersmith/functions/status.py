"""Order status normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import as_col, strip

# Stripped, lower-cased spellings and the status each one means. Anything else is pending.
STATUS_SPELLINGS = {
    "done": "completed",
    "complete": "completed",
    "completed": "completed",
    "canceled": "cancelled",
    "cancelled": "cancelled",
    "pending": "pending",
    "refunded": "refunded",
}

DEFAULT_STATUS = "pending"


def normalize_status(c: Column | str) -> Column:
    """One of completed, cancelled, refunded or pending; null and unknown text are pending."""
    key = F.lower(strip(as_col(c)))
    out = None
    for status in sorted(set(STATUS_SPELLINGS.values())):
        spellings = [k for k, v in STATUS_SPELLINGS.items() if v == status]
        cond = key.isin(*spellings)
        out = F.when(cond, F.lit(status)) if out is None else out.when(cond, F.lit(status))
    return out.otherwise(F.lit(DEFAULT_STATUS))
