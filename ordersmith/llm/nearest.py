"""Exact nearest vectors by inner product, with a bit-sliced index.

Each block of rows is indexed by its components: slice ``b`` of a component is a bitmap of the rows
whose quantised value has bit ``b`` set. A query's score is a weighted sum of components, so its
slices are added up with bitmap arithmetic, 64 rows in a machine word. Reading the sum's slices from
the most significant one downward then selects the top rows without looking at any of them singly.

Values and weights are quantised to few bits, which moves a sum by a known amount at most. Rows
within that distance of the last place are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.vectors import in_blocks

#: Bits kept of components and of query weights.
SLICE_BITS = 7
WEIGHT_BITS = 5
#: Queries whose sums are taken together.
TOGETHER = 16


@dataclass
class Index:
    """Slices of a block of rows, as one bitmap per component and bit, then the same inverted, then an
    empty one. ``step`` is the width of a quantised value, ``spread`` the largest norm of what
    quantising leaves out, ``norm`` the largest norm of a row."""

    slices: np.ndarray
    bits: int
    step: int
    spread: float
    norm: float


def sliced(parts: np.ndarray) -> Index:
    """The bit-sliced index of the rows of ``parts``."""
    low = parts.min(axis=0)
    span = int((parts.max(axis=0) - low).max())
    shift = max(0, span.bit_length() - SLICE_BITS)
    bits = max(1, span.bit_length() - shift)
    values = (parts - low) >> shift
    left_out = parts - low - (values << shift) - ((1 << shift) - 1) / 2
    maps = np.zeros((parts.shape[1], bits, -(-len(parts) // 64) * 8), dtype=np.uint8)
    for b in range(bits):
        packed = np.packbits(((values >> b) & 1).astype(np.uint8).T, axis=1, bitorder="little")
        maps[:, b, : packed.shape[1]] = packed
    maps = maps.reshape(-1, maps.shape[2]).view("<u8")
    largest = lambda x: float(np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max()))
    return Index(np.concatenate([maps, ~maps, np.zeros_like(maps[:1])]), bits, 1 << shift, largest(left_out), largest(parts))


def _summed(index: Index, weights: np.ndarray) -> np.ndarray:
    """The slices of the weighted sums of all rows, one sum for each row of ``weights``.

    A weight is written as a sum of powers of two with few terms, some negative. A negative
    term adds the inverted slices, which shifts all rows of a query alike."""
    size = np.abs(weights)
    half, more = size >> 1, size + (size >> 1)
    plus, minus = more & ~half, half & ~more
    plus, minus = np.where(weights > 0, plus, minus), np.where(weights > 0, minus, plus)
    terms = np.concatenate([plus, minus], axis=1)
    powers = int(terms.max()).bit_length()
    levels: list[list[np.ndarray]] = [[] for _ in range(powers + index.bits)]
    empty = len(index.slices) - 1
    for power in range(powers):
        used = (terms >> power) & 1 == 1
        most = int(used.sum(axis=1).max())
        if not most:
            continue
        order = np.argsort(~used, axis=1, kind="stable")[:, :most]
        for b in range(index.bits):
            levels[power + b].append(np.where(np.take_along_axis(used, order, axis=1), order * index.bits + b, empty).T)
    out, carried, at = [], [], 0
    while at < len(levels) or carried:
        here = carried + ([index.slices[np.concatenate(levels[at])]] if at < len(levels) and levels[at] else [])
        added = np.concatenate(here) if here else np.zeros((1, len(weights), index.slices.shape[1]), dtype=np.uint64)
        carried = []
        # Three bits of one weight make one of that weight and one of twice the weight.
        while len(added) > 2:
            rest, third = len(added) % 3, len(added) // 3
            one, two, three = (added[rest + i * third : rest + (i + 1) * third] for i in range(3))
            either = one ^ two
            two &= one
            np.bitwise_xor(either, three, out=one)
            either &= three
            two |= either
            carried.append(two)
            added = added[: rest + third]
        if len(added) == 2:
            carried.append(added[:1] & added[1:])
            added = added[:1] ^ added[1:]
        out.append(added[0])
        at += 1
    return np.stack(out)


def _top_or_close(sums: np.ndarray, rows: np.ndarray, k: int, slack: np.ndarray) -> np.ndarray:
    """Bitmaps of the ``rows`` whose sum is among the ``k`` largest or at most ``slack`` below them."""
    chosen, open_rows = np.zeros_like(rows), rows.copy()
    last = np.zeros(len(rows), dtype=object)
    for level in range(len(sums) - 1, -1, -1):
        better = open_rows & sums[level]
        many = np.bitwise_count(chosen | better).sum(axis=1) >= k
        last += many.astype(object) * (1 << level)
        chosen = np.where(many[:, None], chosen, chosen | better)
        open_rows = np.where(many[:, None], better, open_rows & ~sums[level])
    lowest = np.maximum(last - slack.astype(object), 0)
    above, equal = np.zeros_like(rows), rows.copy()
    for level in range(len(sums) - 1, -1, -1):
        bit = np.array([(int(x) >> level) & 1 for x in lowest], dtype=bool)[:, None]
        above = np.where(bit, above, above | (equal & sums[level]))
        equal = np.where(bit, equal & sums[level], equal & ~sums[level])
    return above | equal


def top_rows(queries: dict[str, np.ndarray], rows: dict[str, np.ndarray], k: int) -> list[np.ndarray]:
    """Query id, row id and exact score of the ``k`` best rows for each query, itself left out."""
    index, found = sliced(rows["parts"]), []
    every = np.zeros(index.slices.shape[1] * 8, dtype=np.uint8)
    packed = np.packbits(np.ones(len(rows["id"]), dtype=np.uint8), bitorder="little")
    every[: len(packed)] = packed
    own = np.searchsorted(rows["id"], queries["id"])
    has_own = (own < len(rows["id"])) & (rows["id"][np.minimum(own, len(rows["id"]) - 1)] == queries["id"])
    for start in range(0, len(queries["id"]), TOGETHER):
        part = slice(start, start + TOGETHER)
        exact = queries["parts"][part]
        shift = max(0, int(np.abs(exact).max()).bit_length() - WEIGHT_BITS)
        weights = (exact + ((1 << shift) >> 1)) >> shift
        norm = lambda x: np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))
        off = norm(weights << shift) * index.spread + norm(exact - (weights << shift)) * index.norm
        slack = np.ceil(2 * off * (1 + 1e-9) / (index.step << shift)).astype(np.int64) + 1
        open_rows = np.repeat(every.view("<u8")[None], len(exact), axis=0)
        for i in np.flatnonzero(has_own[part]):
            open_rows[i, own[start + i] // 64] &= ~np.uint64(1 << int(own[start + i] % 64))
        close = _top_or_close(_summed(index, weights), open_rows, k, slack)
        for i, bitmap in enumerate(close):
            at = np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
            scores = rows["parts"][at] @ exact[i]
            best = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(best), queries["id"][start + i]), rows["id"][at[best]], scores[best]))
    return [np.concatenate(c) for c in zip(*found, strict=True)]


def nearest(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """For each of ``queries`` the ``k`` best of ``rows`` by inner product: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``. Both are tables of whole vectors; a row never finds itself.

    Ties go to the smaller id. With fewer other rows than ``k`` all are returned; empty tables give
    no rows. Vectors of fewer components count as ending in zeros."""
    schema = "query_id long, vec_id long, score long"
    found = in_blocks(queries.drop("label"), rows.drop("label"), lambda q, r: top_rows(q, r, k), schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
