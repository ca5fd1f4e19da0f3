"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Anchors are joined by a minimum spanning tree. A row's score at a parent bounds its score at the child:
they differ by the length of the edge times the row's norm at most. So only the root is scored against
every row; every other anchor is scored against the rows whose bounds overlap the window of scores
that it looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.common import stored
from ordersmith.llm.vectors import in_blocks, products

#: Anchors in a tree, and rows in a block, which are scored in tiles of ``TILE``.
ANCHORS = 1024
ROWS = 65536
TILE = 8192


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, length of the edge to it, and depth of every point in a minimum spanning tree with
    the first point as root."""
    points = points.astype(np.float64)
    parent, depth = np.zeros((2, len(points)), dtype=np.int64)
    squares = (points**2).sum(axis=1)
    away = lambda i: np.sqrt(np.maximum(squares + squares[i] - 2 * points @ points[i], 0))
    edge, done = away(0), np.arange(len(points)) == 0
    for _ in range(len(points) - 1):
        new = int(np.where(done, np.inf, edge).argmin())
        done[new], depth[new] = True, depth[parent[new]] + 1
        there = away(new)
        nearer = ~done & (there < edge)
        parent[nearer], edge[nearer] = new, there[nearer]
    # Bounds need true lengths, and differences lose less than the formula above.
    return parent, np.sqrt(((points - points[parent]) ** 2).sum(axis=1)), depth


def bounded_scores(
    anchors: np.ndarray,
    tree: tuple[np.ndarray, np.ndarray, np.ndarray],
    rows: np.ndarray,
    wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Scores of ``rows`` at all anchors, and which of them are exact: all those that ``wanted`` names, given
    the numbers of some anchors and the lower and upper bounds of their scores."""
    parent, edge, depth = tree
    norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-9)
    low, high = np.empty((2, len(anchors), len(rows)))
    scores, exact = np.zeros(low.shape, dtype=np.int64), np.zeros(low.shape, dtype=bool)
    for level in range(int(depth.max()) + 1):
        at = np.flatnonzero(depth == level)
        if level:
            reach = edge[at, None] * norms + 1
            low[at], high[at] = low[parent[at]] - reach, high[parent[at]] + reach
            near = np.flatnonzero(wanted(at, low[at], high[at]).any(axis=0))
        else:
            near = np.arange(len(rows))
        cells = np.ix_(at, near)
        scores[cells] = products(anchors[at], rows[near])
        low[cells] = high[cells] = scores[cells]
        exact[cells] = True
    return scores, exact


def _tiles(rows: dict[str, np.ndarray]) -> Iterator[dict[str, np.ndarray]]:
    for start in range(0, len(rows["id"]), TILE):
        yield {name: column[start : start + TILE] for name, column in rows.items()}


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -score))[:k]


def own_label(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], k: int) -> list[np.ndarray]:
    """Anchor, row and score of the ``k`` best other rows with each anchor's label."""
    tree, none = spanning_tree(anchors["parts"]), np.zeros(0, dtype=np.int64)
    best = [(none, none)] * len(anchors["id"])
    worst = np.full(len(best), -np.inf)
    for tile in _tiles(rows):
        same = (anchors["label"][:, None] == tile["label"]) & (anchors["id"][:, None] != tile["id"])

        def wanted(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            sure = np.where(same[at], low, -np.inf)
            floor = np.partition(sure, -k, axis=1)[:, -k] if sure.shape[1] >= k else np.full(len(at), -np.inf)
            return same[at] & (high >= np.maximum(floor, worst[at])[:, None])

        scores, exact = bounded_scores(anchors["parts"], tree, tile["parts"], wanted)
        for i, (ids, found) in enumerate(best):
            new = np.flatnonzero(exact[i] & same[i] & (scores[i] >= worst[i]))
            ids, found = np.concatenate([ids, tile["id"][new]]), np.concatenate([found, scores[i, new]])
            kept = _best(found, ids, k)
            best[i] = ids[kept], found[kept]
            if len(kept) == k:
                worst[i] = found[kept[-1]]
    sizes = [len(ids) for ids, _ in best]
    return [np.repeat(anchors["id"], sizes), *(np.concatenate(c) for c in zip(*best, strict=True))]


def other_labels(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], k: int, least: int, most: int) -> list[np.ndarray]:
    """For each anchor and each of its ``scores``, the ``k`` best rows of other labels between ``least`` and
    ``most`` hundredths of it: anchor, place of the positive, row and score."""
    tree, found = spanning_tree(anchors["parts"]), []
    floors = [-(-least * s // 100) for s in anchors["scores"]]
    tops = [most * s // 100 for s in anchors["scores"]]
    bottom, top = (np.array([f(x) for x in windows]) for f, windows in ((min, floors), (max, tops)))
    for tile in _tiles(rows):
        other = anchors["label"][:, None] != tile["label"]
        wanted = lambda at, low, high: other[at] & (high >= bottom[at, None]) & (low <= top[at, None])
        scores, exact = bounded_scores(anchors["parts"], tree, tile["parts"], wanted)
        fit = exact & other & (scores >= bottom[:, None]) & (scores <= top[:, None])
        for i in np.flatnonzero(fit.any(axis=1)):
            near = np.flatnonzero(fit[i])
            near = near[_best(scores[i, near], tile["id"][near], len(near))]
            falling = -scores[i, near]
            for place, (f, t) in enumerate(zip(floors[i], tops[i], strict=True)):
                start, end = np.searchsorted(falling, -t, "left"), np.searchsorted(falling, -f, "right")
                chosen = near[start : min(end, start + k)]
                if len(chosen):
                    found.append((np.full(len(chosen), anchors["id"][i]), np.full(len(chosen), place), tile["id"][chosen], scores[i, chosen]))
    if not found:
        return [np.zeros(0, dtype=np.int64)] * 4
    anchor, place, ids, score = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((ids, -score, place, anchor))
    anchor, place, ids, score = anchor[order], place[order], ids[order], score[order]
    first = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(place) != 0)])
    kept = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)])) < k
    return [anchor[kept], place[kept], ids[kept], score[kept]]


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best rows
    of other labels whose score is ``least`` to ``most`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    ``anchors`` and ``rows`` are tables of whole vectors with labels. Ties go to the smaller id. Anchors without
    another row of their label, and positives below zero, have no negatives; empty tables give no rows."""
    found = in_blocks(anchors, rows, lambda a, r: own_label(a, r, positives), "anchor_id long, id long, score long", ANCHORS, ROWS)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    best = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("best"))
    asked = anchors.join(best, anchors["id"] == best["anchor_id"]).select(
        "id", "label", "parts", F.col("best.id").alias("positive_ids"), F.col("best.score").alias("scores")
    )
    asked = stored(asked, "negatives-positives")
    met = in_blocks(
        asked.drop("positive_ids"), rows, lambda a, r: other_labels(a, r, negatives, least, most),
        "anchor_id long, place long, negative_id long, negative_score long", ANCHORS, ROWS,
    )
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    met = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    at = F.col("place").cast("int")
    return met.join(asked, met["anchor_id"] == asked["id"]).select(
        "anchor_id", F.get("positive_ids", at).alias("positive_id"), "rank", "negative_id",
        F.get("scores", at).alias("positive_score"), "negative_score",
    )
