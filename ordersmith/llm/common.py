"""Small helpers shared by the text operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.session import run_folder

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to the cluster's shared work folder and read back.

    Later steps start from the files, so a lost executor costs no more than its own tasks."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_library() -> None:
    """Make this library importable in the active session's Python workers, so that it need
    not be installed on the executors."""
    _send_library(SparkSession.active().sparkContext.applicationId)


@lru_cache(maxsize=1)
def _send_library(_application: str) -> None:
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, zero: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """``merge`` of all ``values`` before each place, from ``zero`` on, and of all of them in one more entry.

    ``merge`` must not depend on how values are grouped, as with sums and maxima. They are merged in parts of
    about the square root of their number, since an array that grows is copied at every step."""

    def grown(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda a, x: F.concat(a, F.array(merge(F.element_at(a, -1), x))))

    def cut(all_values: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(all_values))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.size(all_values) - 1, step), lambda i: F.slice(all_values, i + 1, step))

    def joined(parts: Column) -> Column:
        def inner(starts: Column) -> Column:
            each = F.transform(parts, lambda p, i: F.slice(grown(p, F.get(starts, i)), F.lit(1), F.size(p)))
            return F.concat(F.flatten(each), F.array(F.element_at(starts, -1)))

        return bound(grown(F.transform(parts, lambda p: F.aggregate(p, zero, lambda a, x: merge(a, x))), zero), inner)

    # Few values are merged faster in one part.
    return bound(values, lambda v: F.when(F.size(v) > 64, bound(cut(v), joined)).otherwise(grown(v, zero)))


def split_words(text: Column) -> Column:
    """The runs of characters other than white space, in order."""
    return F.array_remove(F.split(text, r"[ \t-\r]+", -1), "")


def on_columns(docs: DataFrame, used: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to the columns ``used`` of ``docs``; the others are carried past it.

    So a step may add columns of any name without touching those that ``docs`` has."""
    others = [c for c in docs.columns if c not in used]
    carried = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(0)
    done = step(docs.select(*used, carried.alias("carried_columns")))
    return done.select(*(F.col(c) if c in used else F.col("carried_columns")[c].alias(c) for c in docs.columns))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
