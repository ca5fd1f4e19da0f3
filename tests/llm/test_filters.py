"""Quality rules, sharding, near-duplicates and benchmark passages against plain versions."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from ordersmith.llm import decontamination, quality, sharding, simhash

# Made-up texts: empty, blank, long, repetitive and full of signs.
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a b c d e f g h " * 3,
    "x\n\nx\n x\nx",
    "é#|<b>&\x0bÜ  $$",
    "w " * 20_000,
    " ".join(map(str, range(500))) + " 0 1 2 3 4 5 6 7 8",
]
DOCS = "doc_id long, text string, lang string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_counts_match_a_plain_count(spark):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        signs = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), signs, len(lines) - len(set(lines)), len(repeated)

    rows = quality.with_signals(documents(spark, TEXTS)).orderBy("doc_id")
    counts = rows.select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert list(map(tuple, counts)) == [plain(t) for t in TEXTS]


def test_cutoffs_reject_junk_and_are_only_set_with_enough_labels(spark):
    # Made-up documents: ordinary words, some with a sign behind each word.
    def text(i):
        return " ".join(f"word{i * 31 + k}" + ("###" if i % 10 == 0 else "") for k in range(30))

    rows = [(i, text(i), "en" if i < 900 else None) for i in range(930)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit("clash"))
    labels = spark.createDataFrame([(i, 0 if i % 10 == 0 else 1) for i in range(930)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judged(docs, labels.union(labels)).collect()}
    assert all(kept[i] == (i % 10 != 0) for i in range(900))
    assert all(kept[i] for i in range(900, 930))
    assert quality.judged(docs.limit(0), labels).count() == 0


def test_binomial_bound_is_exact(spark):
    p = spark.range(1).select(quality.at_most(F.lit(1), F.lit(4), 0.5), quality.at_most(F.lit(4), F.lit(4), 0.5)).first()
    assert tuple(p) == (pytest.approx(5 / 16), 1.0)


def test_shards_follow_weights_and_growth_moves_rows_only_to_the_new_shard(spark):
    keys = spark.range(20_000).select(F.when(F.col("id") > 9, F.col("id")).alias("key"))
    placed = keys.select(
        "key", sharding.shard_of(F.col("key"), [1, 1, 2]).alias("shard"), sharding.shard_of(F.col("key"), [1, 1, 2, 1]).alias("grown")
    )
    rows = sharding.with_slots(placed, "key").collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sizes[2] == pytest.approx(10_000, rel=0.05)
    assert {r["grown"] for r in rows if r["grown"] != r["shard"]} == {3}
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count_of_bits():
    assert [simhash.fingerprint(t) % 2**64 for t in TEXTS] == [plain_fingerprint(t) for t in TEXTS]


def plain_groups(prints, distance):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in root:
        for b in root:
            if a < b and ((a ^ b) % 2**64).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in root}


@pytest.mark.parametrize("distance,crowd", [(2, 32), (2, 3), (3, 4)])
def test_groups_equal_those_of_all_pairs(spark, distance, crowd):
    rng = random.Random(distance)
    centres = [rng.getrandbits(63) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(40), rng.randint(0, 4))) for c in centres for _ in range(10)}
    rows = spark.createDataFrame([(p,) for p in prints], "print long")
    roots = dict(simhash.components(simhash.links(rows, distance, crowd=crowd)).collect())
    assert {p: roots.get(p, p) for p in prints} == plain_groups(prints, distance)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"t{i}" for i in range(400))
    rows = [(3, long, "a"), (1, long, "b"), (1, long, "b"), (None, long, "c"), (5, None, "d"), (4, "", "e"), (None, "only here", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["print"] for r in kept.collect()) == ["b", "e", "f"]
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0


def plain_passages(text, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, found = word.findall(lowered(text)), set(), set()
    for item_id, item in items:
        item = word.findall(lowered(item))
        for window in [item[i : i + 13] for i in range(max(1, len(item) - 12))] if item else []:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found)


def test_passages_match_a_plain_search(spark):
    rng = random.Random(7)
    sentence = lambda n: " ".join(rng.choice(["A", "b", "é"]) for _ in range(n))
    items = [(f"q{i}", sentence(n)) for i, n in enumerate([0, 1, 4, 12, 13, 14, 25, 40])] + [("null", None)]
    texts = [None, "", *(f"{sentence(rng.randrange(40))}, {items[i % 8][1][i % 5 :]}" for i in range(150))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for part_chars in (10**6, 60):
        found = decontamination.with_passages(documents(spark, texts), benchmark.union(benchmark), part_chars)
        rows = found.orderBy("doc_id").collect()
        assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == [plain_passages(t, items) for t in texts]
    assert decontamination.with_passages(documents(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0


def test_passages_point_into_the_original_text(spark):
    quoted = "ONE, two; three four five"
    docs = documents(spark, [f"Über … {quoted}!"])
    row = decontamination.with_passages(docs, spark.createDataFrame([("q", "one two three four five")], "item_id string, text string")).first()
    start, end = row["passages"][0]
    assert row["text"][start:end] == quoted and row["contaminated"]
