"""Column expressions. Every function returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so it stays inside whole-stage code generation."""

from ordersmith.functions.text import NULL_TOKENS, WHITESPACE, as_col, null_tokens_to_null, strip, strip_to_null
from ordersmith.functions.dates import (
    ORDER_DATE_FORMATS,
    SIGNUP_DATE_FORMATS,
    parse_order_date,
    parse_signup_ts,
    parse_with_formats,
    year_month,
)
from ordersmith.functions.amounts import parse_amount
from ordersmith.functions.status import STATUS_SPELLINGS, normalize_status
from ordersmith.functions.email import is_valid_email, normalize_email
from ordersmith.functions.money import count_text, money_mean, money_sum, money_text, round2, whole_money_text

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE",
    "ORDER_DATE_FORMATS",
    "SIGNUP_DATE_FORMATS",
    "STATUS_SPELLINGS",
    "as_col",
    "count_text",
    "is_valid_email",
    "money_mean",
    "money_sum",
    "money_text",
    "normalize_email",
    "normalize_status",
    "null_tokens_to_null",
    "parse_amount",
    "parse_order_date",
    "parse_signup_ts",
    "parse_with_formats",
    "round2",
    "strip",
    "strip_to_null",
    "whole_money_text",
    "year_month",
]
