"""Work on many spans in one text: results as plain loops give them, in near linear time."""

import random
import re
import time
from itertools import accumulate

from pyspark.sql import functions as F

from ordersmith.llm import pii
from ordersmith.llm.common import running


def test_running_totals_and_maxima(spark):
    rng = random.Random(6)
    rows = [[rng.randrange(50) for _ in range(n)] for n in (0, 1, 2, 3, 4, 5, 16, 17, 300)]
    df = spark.createDataFrame([(r,) for r in rows], "v array<int>")
    got = df.select(running(F.col("v"), F.lit(0), lambda a, b: a + b), running(F.col("v"), F.lit(0), F.greatest)).collect()
    assert [tuple(r) for r in got] == [(list(accumulate(r, initial=0)), list(accumulate(r, max, initial=0))) for r in rows]


def test_spans_apart_from_others(spark):
    rng = random.Random(7)
    some = lambda: sorted((s, s + rng.randrange(1, 9)) for s in (rng.randrange(120) for _ in range(rng.randrange(12))))
    rows = [(some(), some()) for _ in range(200)]
    span = "array<struct<start:int,end:int>>"
    df = spark.createDataFrame(rows, f"a {span}, b {span}")
    got = [[tuple(s) for s in r[0]] for r in df.select(pii.apart(F.col("a"), F.col("b"))).collect()]
    assert got == [[s for s in a if not any(s[0] < o[1] and o[0] < s[1] for o in b)] for a, b in rows]


def test_a_log_with_very_many_addresses(spark):
    # A made-up log: addresses, some of them impossible, between other numbers and accented words.
    rng = random.Random(9)
    lines = [f"é {i} from {'.'.join(str(rng.randrange(290)) for _ in range(4))} to user{i}@host{i % 7}.example" for i in range(50_000)]
    text = "\n".join(lines)
    started = time.monotonic()
    row = pii.with_spans(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    row = row.select("spans", pii.masked(F.col("text"), F.col("spans")).alias("masked")).first()
    assert time.monotonic() - started < 90
    ips = [m.span() for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    strict = [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["strict"]]
    assert [s[1:] for s in strict if s[0] == "ip"] == ips
    assert [text[s:e] for k, s, e in strict if k == "email"] == re.findall(r"user[0-9]+@host[0-9]\.example", text)
    assert row["masked"].count("[EMAIL]") == 50_000 and "@" not in row["masked"]
