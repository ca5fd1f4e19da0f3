"""Text cleanup: null tokens and Unicode-aware stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a CSV export uses for "missing". A value equal to one of these, byte for
# byte (no trimming, case as written), is read as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode white space (the White_Space property): tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad .. hair space,
# line separator, paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the text equals a null token exactly, else the text unchanged."""
    c = as_col(c)
    return F.when(~c.isin(*tokens), c)


def strip(c: Column | str) -> Column:
    """Strip outer Unicode white space (tabs and no-break spaces included); null stays null.

    ``btrim`` with a character set is a plain scan, cheaper than a regular expression."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def strip_to_null(c: Column | str) -> Column:
    """Strip, and turn an empty result into null."""
    s = strip(c)
    return F.when(s != F.lit(""), s)
