"""Exact searches over vectors against plain comparisons of all rows."""

import math
import random

import numpy as np
import pytest

from ordersmith.llm import nearest, negatives, vectors

ROWS = "vec_id long, embedding array<double>, label int"


def made_up_rows(n, width=12, seed=3):
    """Random rows with repeats, equal vectors, gaps, large components and a vector of zeros."""
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(width)], rng.randrange(4)) for i in range(n)]
    rows += [(n + i, rows[n // 2][1], rng.randrange(4)) for i in range(6)]
    rows += [(n + 10, [0.0] * width, 1), (n + 11, [9.5] * width, 2), (n + 12, [-70000.25] + [0.1] * (width - 1), 2), rows[n // 3], rows[n // 3]]
    rows += [(n + 20, None, 1), (n + 21, [math.nan] * width, 1), (n + 22, [math.inf] + [0.1] * (width - 1), 1)]
    rows += [(n + 23, [None] + [0.1] * (width - 1), 1), (None, [0.5] * width, 1), (n + 24, [0.5] * width, None)]
    return rows


def whole(rows, labelled=False):
    """Whole-number vectors and labels by id."""
    fit = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    return {i: ([math.floor(256 * x) for x in v], y) for i, v, y in rows if i is not None and fit(v) and not (labelled and y is None)}


def product(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize(("n", "width", "k"), [(700, 12, 5), (90, 3, 5), (3, 4, 5), (300, 64, 1)])
def test_nearest_rows_equal_a_comparison_of_all(spark, n, width, k):
    rows = made_up_rows(n, width)
    table = vectors.whole_vectors(spark.createDataFrame(rows, ROWS), "vec_id", "embedding")
    got = sorted(tuple(r) for r in nearest.nearest(table.where("id % 3 = 0"), table, k).collect())
    known, want = whole(rows), []
    for q, (v, _) in known.items():
        if q % 3 == 0:
            best = sorted((-product(v, w), i) for i, (w, _) in known.items() if i != q)[:k]
            want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_no_vectors_have_no_nearest_rows(spark):
    table = vectors.whole_vectors(spark.createDataFrame([(1, None, 1)], ROWS), "vec_id", "embedding")
    assert nearest.nearest(table, table).collect() == []


def test_few_candidates_are_scored_exactly():
    rng = np.random.default_rng(1)
    parts = rng.normal(0, 32, (5000, 64)).astype(np.int64)
    index = nearest.sliced(parts)
    weights = rng.integers(-16, 16, (3, 64))
    sums = nearest._summed(index, weights)
    bits = np.unpackbits(sums.view(np.uint8), axis=2, bitorder="little")[:, :, :5000].astype(np.int64)
    total = (bits << np.arange(len(bits))[:, None, None]).sum(axis=0)
    want = weights @ ((parts - parts.min(axis=0)) // index.step).T
    assert (np.ptp(total - want, axis=1) == 0).all()


@pytest.mark.parametrize(("n", "width"), [(600, 12), (200, 3), (4, 4)])
def test_hard_negatives_equal_a_comparison_of_all(spark, n, width):
    rows = made_up_rows(n, width)
    table = vectors.whole_vectors(spark.createDataFrame(rows, ROWS), "vec_id", "embedding", "label")
    got = sorted(tuple(r) for r in negatives.hard_negatives(table.where("id % 5 = 0"), table).collect())
    known, want = whole(rows, labelled=True), []
    for a, (v, label) in known.items():
        if a % 5:
            continue
        scored = sorted((-product(v, w), i, y) for i, (w, y) in known.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(s, i) for s, i, y in scored if y != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            want += [(a, positive, r, i, -p, -s) for r, (s, i) in enumerate(fit, 1)]
    assert got == sorted(want)


def test_bounds_leave_out_rows_far_from_the_window():
    rng = np.random.default_rng(2)
    anchors = rng.normal(0, 3, (1, 8)) + rng.normal(0, 1, (40, 8))
    anchors, rows = (256 * anchors).astype(np.int64), (256 * rng.normal(0, 1, (500, 8))).astype(np.int64)
    wanted = lambda at, low, high: high >= 1_000_000
    scores, exact = negatives.bounded_scores(anchors, negatives.spanning_tree(anchors), rows, wanted)
    full = anchors @ rows.T
    assert (scores[exact] == full[exact]).all() and exact[full >= 1_000_000].all()
    assert exact.mean() < 0.7


def test_a_spanning_tree_has_the_shortest_edges():
    parent, edge, depth = negatives.spanning_tree(np.array([[0], [10], [11], [2], [30], [2]]))
    assert sorted(edge) == [0, 0, 1, 2, 8, 19]
    assert (depth[1:] == depth[parent[1:]] + 1).all()
