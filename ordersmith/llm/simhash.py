"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; a bit is 1 if it is set in over half the hashes of the text's word
shingles. Texts whose fingerprints differ in a few bits are linked, and linked texts form a
group.

Links are found by the pigeonring principle. Put the 64 bits on a ring and cut it into
segments. If two fingerprints differ in at most ``d`` bits, then from some segment on, every
chain of ``n`` consecutive segments differs in at most ``n * d / segments`` bits. Chains whose
budget is below one bit must be equal, so they are the join key; the longer chains are checked
in turn before the full distance.

Some keys are shared by very many fingerprints, such as those of thousands of slightly changed
copies. Their pairs are not compared. Each of them is linked instead to the patterns around it
at half the distance: two fingerprints within ``d`` bits have such a pattern in common, and
few fingerprints surround one pattern. That finds the same groups with work in proportion to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.common import fresh_name, send_library, stored

SEGMENTS = 9
#: Keys shared by more fingerprints than this are linked by common patterns, not in pairs.
CROWD = 32


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 for a text without words.

    Only A to Z are lower-cased; words are split at ASCII white space. A text of fewer words
    than ``shingle`` is one shingle. Repeated shingles count each time."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = (b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of every text, as a long."""
    send_library()

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return prints(text)


def _chain_mask(start: int, length: int, segments: int) -> int:
    """The bits of ``length`` consecutive segments from ``start`` on, as a signed 64-bit mask."""
    edges = [64 * i // segments for i in range(segments + 1)]
    mask = 0
    for i in range(start, start + length):
        mask |= (1 << edges[i % segments + 1]) - (1 << edges[i % segments])
    return mask - (1 << 64) if mask >> 63 else mask


def links(prints: DataFrame, distance: int = 2, segments: int = SEGMENTS, crowd: int = CROWD) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct ``print`` values within ``distance`` bits.

    Every pair is within ``distance`` or shares a pattern at half of it, so the pairs have
    exactly the groups of the full list of close pairs."""
    if segments <= distance:
        raise ValueError("more segments than differing bits are needed")
    exact = (segments - 1) // distance if distance else segments
    starts = range(segments if distance else 1)
    keys = F.array(
        *(
            F.struct(F.lit(s).alias("start"), F.col("print").bitwiseAND(_chain_mask(s, exact, segments)).alias("bits"))
            for s in starts
        )
    )
    keyed = prints.select("print", F.explode(keys).alias("k")).select("print", "k.start", "k.bits")
    sizes = keyed.groupBy("start", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(sizes, "simhash-keys")
    small = shared.where(F.col("n") <= crowd).drop("n")
    member = keyed.join(small, ["start", "bits"])
    a, b = member.alias("a"), member.alias("b")
    differing = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")))
    close = (F.col("a.print") < F.col("b.print")) & (differing <= distance)
    for length in range(exact + 1, segments):
        masks = F.element_at(F.array(*(F.lit(_chain_mask(s, length, segments)) for s in starts)), F.col("a.start") + 1)
        chain = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")).bitwiseAND(masks))
        close = (chain <= length * distance // segments) & close
    pairs = a.join(b, (F.col("a.start") == F.col("b.start")) & (F.col("a.bits") == F.col("b.bits")) & close).select(
        F.col("a.print").alias("a"), F.col("b.print").alias("b")
    )
    return pairs.union(_crowded_links(keyed.join(shared.where(F.col("n") > crowd), ["start", "bits"]), distance)).distinct()


def _crowded_links(crowded: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints with crowded keys, through patterns they have in common.

    For an odd distance the patterns lie at the larger half, so their partners are checked."""
    flips = [sum(1 << i for i in c) for n in range((distance + 1) // 2 + 1) for c in combinations(range(64), n)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    around = crowded.select("print").distinct()
    around = around.select("print", F.explode(F.array(*map(F.lit, signed))).alias("flip"))
    around = around.select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("pattern"))
    if distance % 2 == 0:
        lowest = around.groupBy("pattern").agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1)
        lowest = lowest.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
        return lowest.where("a < b")
    groups = around.groupBy("pattern").agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1)
    pairs = groups.select("prints", F.explode("prints").alias("a")).select("a", F.explode("prints").alias("b"))
    return pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every value in ``pairs`` (``a``, ``b``): the smallest value
    that it is connected to.

    Each round links every node's neighbours to the smallest of them, first the larger ones,
    then the smaller ones, until each node hangs on its root alone. The number of rounds grows
    with the logarithm of the longest chain."""
    edges, before = stored(pairs.select("a", "b").where("a <> b"), "components"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        to_low = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        small = large.join(low, "a").select(F.explode(to_low).alias("e")).select("e.a", "e.b")
        edges = stored(small.where("a <> b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state


def groups(prints: DataFrame, distance: int = 2) -> DataFrame:
    """One row per distinct ``print`` in ``prints`` (``doc_id``, ``print``).

    ``component_id`` is the smallest ``doc_id`` of all documents connected through
    fingerprints at most ``distance`` bits apart, null if none has an id. ``keeps`` is true for
    the one fingerprint of each group that has this document."""
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("lowest")), "simhash-distinct")
    roots = components(links(distinct, distance))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left")
    rooted = rooted.select("print", "lowest", F.coalesce("root", "print").alias("root"))
    # Documents without an id come last.
    first = F.min(F.struct(F.isnull("lowest").alias("unnamed"), "lowest", F.col("print").alias("keeper")))
    chosen = rooted.groupBy("root").agg(first.alias("first")).select("root", "first.lowest", "first.keeper")
    return rooted.drop("lowest").join(chosen, "root").select(
        "print", F.col("lowest").alias("component_id"), (F.col("print") == F.col("keeper")).alias("keeps")
    )


def grouped(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every row of ``docs``.

    Null and empty texts have fingerprint 0 and are linked like any other; repeated rows
    get equal results."""
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")), "simhash-prints")
    return prints.join(groups(prints, distance).drop("keeps"), "print")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The document of each group with the smallest ``doc_id``; one of them if rows repeat.

    Rows meet by fingerprint and id, so many copies of one text do not meet in one task."""
    name = fresh_name(docs, "print")
    printed = stored(docs.withColumn(name, fingerprints(F.col("text"), shingle)), "simhash-documents")
    chosen = groups(printed.select("doc_id", F.col(name).alias("print")), distance).where("keeps")
    key = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    chosen = chosen.select(F.col("print").alias(name), key("component_id").alias(f"{name}_id"))
    kept = printed.withColumn(f"{name}_id", key("doc_id")).join(chosen, [name, f"{name}_id"])
    return kept.dropDuplicates([name, f"{name}_id"]).select(docs.columns)
