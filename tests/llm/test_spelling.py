"""Spelling variants against a comparison of all words with each other."""

import random

from ordersmith.llm import spelling


def one_letter_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def plain_variants(counts, times=10):
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def found_variants(spark, counts, **options):
    counted = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {tuple(r) for r in spelling.variants(counted, **options).collect()}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    counts = {}
    # Few letters make for many near words, also at both ends and in repeated bigrams.
    for letters, size in (("ab", 7), ("aàÿz", 8), ("abcde", 9)):
        for _ in range(60):
            word = "".join(rng.choice(letters) for _ in range(size))
            counts[word] = rng.choice([2, 3, 25, 400, 5000])
            for _ in range(3):
                i, c = rng.randrange(len(word) + 1), rng.choice(letters)
                changed = rng.choice([word[:i] + c + word[i:], word[:i] + c + word[i + 1 :], word[:i] + word[i + 1 :]])
                if len(changed) >= 7:
                    counts.setdefault(changed, rng.choice([2, 3, 25, 400]))
    want = plain_variants(counts)
    assert sum(w[1] is not None for w in want) > 50
    assert found_variants(spark, counts) == want


def test_chains_of_forms_lead_to_their_end(spark):
    counts = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000, "abcdefghijk": 20000, "unrelated": 5}
    rows = found_variants(spark, counts)
    assert rows == plain_variants(counts)
    assert {r[2] for r in rows} == {"abcdefghijk", "unrelated"}


def test_words_are_counted_from_whole_texts(spark):
    # Made-up texts: null, empty, accents, the signs between accented letters, one very long run.
    texts = [None, "", "Ärgerlich ärgerlich ÄRGERLICH", "tele-phone telephone2telephone", "zu kurz", "x" * 50_000 + " " + "x" * 50_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = docs.selectExpr("text").select(spelling.letter_runs(docs["text"]).alias("w")).selectExpr("explode(w) as word")
    counts = {r["word"]: r["n"] for r in spelling.word_counts(words).collect()}
    assert counts == {"Ärgerlich": 2, "telephone": 2, "x" * 50_000: 2}


def test_no_words_give_no_rows(spark):
    assert found_variants(spark, {}) == set()
    assert found_variants(spark, {"lonesome": 2}) == {("lonesome", None, "lonesome", 2, 0, None)}
