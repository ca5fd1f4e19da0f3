"""Reusable table operators."""

from ordersmith.operators.dedup import keep_latest
from ordersmith.operators.joins import left_join_exact
from ordersmith.operators.median import approx_group_quantiles, exact_group_median, impute_group_median
from ordersmith.operators.profile import metrics_table, null_counts_table

__all__ = [
    "approx_group_quantiles",
    "exact_group_median",
    "impute_group_median",
    "keep_latest",
    "left_join_exact",
    "metrics_table",
    "null_counts_table",
]
