"""Reference SQL for DuckDB stating what the queries return, used to test the Spark plans.

Each query's final ``SELECT`` lives in ``sql/<name>.sql`` beside this module; the common
table expressions they build on are in ``sql/clean_tables.sql``. Macros written as
``@NAME(column)@`` expand to DuckDB expressions generated from the same constants the
Spark code uses (white space, null tokens, date formats and shapes, status spellings,
money rules), so both engines follow one definition.
"""

from __future__ import annotations

import re
from pathlib import Path

from ordersmith.functions.amounts import PLAIN_NUMBER
from ordersmith.functions.dates import FORMAT_SHAPES, ORDER_DATE_FORMATS, SIGNUP_DATE_FORMATS
from ordersmith.functions.email import EMAIL_SHAPE
from ordersmith.functions.money import EM_DASH, EXACT_LIMIT, EXACT_TYPE
from ordersmith.functions.status import DEFAULT_STATUS, STATUS_SPELLINGS
from ordersmith.functions.text import NULL_TOKENS, WHITESPACE

SQL_DIR = Path(__file__).with_name("sql")

# Spark date patterns and the equivalent DuckDB strptime formats.
STRPTIME_FORMATS = {
    "yyyy-M-d": "%Y-%m-%d",
    "d/M/yyyy": "%d/%m/%Y",
    "M/d/yyyy": "%m/%d/%Y",
    "M-d-yyyy": "%m-%d-%Y",
    "d-M-yyyy": "%d-%m-%Y",
    "d-MMM-yyyy": "%d-%b-%Y",
    "yyyy/M/d": "%Y/%m/%d",
    "yyyyMMdd": "%Y%m%d",
    "MMM d, yyyy": "%b %d, %Y",
    "d MMM yyyy": "%d %b %Y",
    "yyyy-M-d H:m:s": "%Y-%m-%d %H:%M:%S",
    "yyyy-M-d'T'H:m:s": "%Y-%m-%dT%H:%M:%S",
}


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_WS = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _dates(c: str, formats: tuple[str, ...]) -> str:
    parts = [
        f"CASE WHEN regexp_full_match({c}, {_lit(FORMAT_SHAPES[f])}) THEN try_strptime({c}, {_lit(STRPTIME_FORMATS[f])}) END"
        for f in formats
    ]
    return "coalesce(" + ", ".join(parts) + ")"


def _status(c: str) -> str:
    key = f"lower({_strip(c)})"
    whens = []
    for status in sorted(set(STATUS_SPELLINGS.values())):
        spellings = ", ".join(_lit(k) for k, v in STATUS_SPELLINGS.items() if v == status)
        whens.append(f"WHEN {key} IN ({spellings}) THEN {_lit(status)}")
    return "(CASE " + " ".join(whens) + f" ELSE {_lit(DEFAULT_STATUS)} END)"


def _money_sum(c: str) -> str:
    exact = f"coalesce(CAST(sum(CASE WHEN abs({c}) < {EXACT_LIMIT:.0f} THEN CAST({c} AS {EXACT_TYPE}) END) AS DOUBLE), 0.0)"
    large = f"coalesce(sum(CASE WHEN abs({c}) >= {EXACT_LIMIT:.0f} THEN {c} END), 0.0)"
    return f"({exact} + {large})"


def _money_text(c: str, places: int) -> str:
    rounded = f"CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38, 10)), {places}) AS DOUBLE)"
    return f"coalesce('$' || format('{{:,.{places}f}}', {rounded}), {_lit(EM_DASH)})"


MACROS = {
    "NULL_TOKEN": lambda c: f"(CASE WHEN {c} IN ({', '.join(_lit(t) for t in NULL_TOKENS)}) THEN NULL ELSE {c} END)",
    "STRIP": _strip,
    "ORDER_DATE": lambda c: f"CAST({_dates(c, ORDER_DATE_FORMATS)} AS DATE)",
    "SIGNUP_TS": lambda c: _dates(_strip(c), SIGNUP_DATE_FORMATS),
    "AMOUNT": lambda c: (
        f"(CASE WHEN regexp_full_match({c}, {_lit(PLAIN_NUMBER)}) AND isfinite(try_cast({c} AS DOUBLE)) "
        f"THEN try_cast({c} AS DOUBLE) END)"
    ),
    "STATUS": _status,
    "VALID_EMAIL": lambda c: f"coalesce(regexp_full_match({_strip(c)}, {_lit(EMAIL_SHAPE)}), false)",
    "MONEY_SUM": _money_sum,
    "ROUND2": lambda c: f"(round_even({c} * 100, 0) / 100)",
    "MONEY_TEXT": lambda c: _money_text(c, 2),
    "WHOLE_MONEY_TEXT": lambda c: _money_text(c, 0),
    "COUNT_TEXT": lambda c: f"coalesce(format('{{:,}}', {c}), {_lit(EM_DASH)})",
}

_MACRO_CALL = re.compile(r"@([A-Z][A-Z0-9_]*)\((\w+)\)@")


def expand(sql: str) -> str:
    """Replace each ``@NAME(column)@`` with its DuckDB expression."""
    return _MACRO_CALL.sub(lambda m: MACROS[m.group(1)](m.group(2)), sql)


def available() -> list[str]:
    """Names of the queries with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "clean_tables")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for ``name`` over views ``raw_orders``, ``raw_customers`` and
    ``products``."""
    base = (SQL_DIR / "clean_tables.sql").read_text(encoding="utf-8")
    final = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return expand("WITH " + _strip_comments(base) + "\n" + final)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
