"""Find passages of test questions and answers in training documents.

Texts are compared as words: A to Z are lower-cased and every other ASCII character that is no
digit or letter separates words. A *window* is ``WINDOW`` consecutive words of a benchmark
item; a shorter item is one window. A document word is hit if it lies in any occurrence of a
window.

One Aho-Corasick automaton holds short seeds of all items, spaced so that every window contains
one. Each document is scanned once; where a seed occurs, the equal words around it are
followed to both sides in document and item, which finds exactly the occurring windows.
The seeds need a small part of the memory that all windows would.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.common import send_library, stored

WINDOW = 13
SEED = 5
#: Benchmark characters in one automaton; a larger benchmark takes several passes.
PART_CHARS = 4_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NORMAL = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20
    for c in range(256)
)
FOUND = "n_words long, runs array<struct<first:int,last:int,start:int,end:int>>, items array<string>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


class Passages:
    """The benchmark's seeds in an automaton, and its items as words."""

    def __init__(self, items: Sequence[tuple[str | None, str | None]]) -> None:
        self.items = [(item_id, words) for item_id, text in items if (words := normal_words(text))]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, words) in enumerate(self.items):
            last = max(0, len(words) - SEED) if len(words) >= WINDOW else 0
            for at in range(0, last + 1, WINDOW - SEED + 1):
                places.setdefault(self._line(words[at : at + SEED]), []).append((n, at))
        self.seeds = ahocorasick.Automaton()
        for seed, where in places.items():
            self.seeds.add_word(seed, (len(seed), where))
        if places:
            self.seeds.make_automaton()

    @staticmethod
    def _line(words: list[bytes]) -> str:
        return f" {b' '.join(words).decode('latin-1')} "

    def runs(self, words: list[bytes]) -> list[tuple[int, int, str | None]]:
        """First word, last word (exclusive) and item id of every longest run of words that
        a document shares with an item and that holds a window."""
        line = self._line(words)
        found, starts, reach = [], None, {}
        for end, (length, places) in self.seeds.iter(line) if len(self.seeds) else ():
            if starts is None:
                starts = np.cumsum([0, *(len(w) + 1 for w in words)])
            at = int(np.searchsorted(starts, end - length + 1))
            for n, place in places:
                if at < reach.get((n, at - place), 0):
                    continue
                item_id, item = self.items[n]
                left, right = 0, 0
                while left < min(at, place) and words[at - left - 1] == item[place - left - 1]:
                    left += 1
                room = min(len(words) - at, len(item) - place)
                while right < room and words[at + right] == item[place + right]:
                    right += 1
                reach[n, at - place] = at + right
                if left + right >= min(WINDOW, len(item)):
                    found.append((at - left, at + right, item_id))
        return found


@lru_cache(maxsize=1)
def _passages(items: Broadcast) -> Passages:
    return Passages(items.value)


def _search(text: str | None, passages: Passages) -> tuple[int, list[dict], list[str]]:
    words = normal_words(text)
    found = passages.runs(words)
    if not found:
        return len(words), [], []
    merged: list[list[int]] = []
    for first, last, _ in sorted(found, key=lambda r: r[:2]):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    spans = [m.span() for m in _WORD.finditer(text.translate(_LOWER))]
    runs = [{"first": a, "last": b, "start": spans[a][0], "end": spans[b - 1][1]} for a, b in merged]
    return len(words), runs, sorted({i for *_, i in found if i is not None})


_LOWER = {c: c + 32 for c in range(0x41, 0x5B)}


def _found_in(docs: DataFrame, items: list[tuple[str | None, str | None]], column: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        passages = _passages(shared)
        for texts in batches:
            yield pd.DataFrame([_search(t, passages) for t in texts], columns=["n_words", "runs", "items"])

    return docs.withColumn(column, search("text"))


def with_passages(docs: DataFrame, benchmark: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """``docs`` with what it shares with ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``, ``n_hit``, ``items`` (sorted ids of the items found), ``passages``
    (start and end of each hit run as character offsets in the original text) and
    ``contaminated``: some word is hit, and at least a twentieth of all words. Columns of these
    names are replaced. Null texts have no words; null item ids mark words but are not listed;
    repeated items count once. A benchmark larger than ``part_chars`` is searched part by part."""
    send_library()
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(chars / part_chars))
    docs = docs.drop("n_words", "n_hit", "items", "passages", "contaminated")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        docs = _found_in(docs, [tuple(r) for r in own.distinct().collect()], f"_found{part}")
        if parts > 1:
            docs = stored(docs, "decontamination")
    found = F.array(*(F.col(f"_found{part}") for part in range(parts)))
    runs = F.flatten(F.transform(found, lambda f: f["runs"]))
    hit = F.flatten(F.transform(runs, lambda r: F.sequence(r["first"], r["last"] - 1)))
    out = docs.withColumns(
        {
            "n_words": F.col("_found0.n_words"),
            "n_hit": F.size(F.array_distinct(hit)).cast("long"),
            "items": F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda f: f["items"])))),
            "passages": F.array_sort(F.transform(runs, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end")))),
        }
    ).drop(*(f"_found{part}" for part in range(parts)))
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
