"""Group spelling variants: words one letter apart, and the common form each stands for.

Near words are found by pivotal grams. All pairs of neighbouring letters (bigrams) have one common
order, rarest first. A word's *prefix* holds its rarest bigrams, three at least, so two of them
share no letter; the cheapest such two are its *pivots*. One changed letter leaves a pivot whole,
and that pivot then lies in the prefix of the near word, or the other way round.

A cut between the pivots makes the position limits strict: the change lies on one side of it, so the
other side, with its pivot, is equal in both words. Words therefore meet by their beginning or end
up to a cut, and are then compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.common import bound, stored

#: Bigrams are counted in this many bins, which bounds the table of counts for any alphabet.
BINS = 1 << 16
#: One change breaks at most two bigrams, so three hold one that stays and two without a common letter.
PREFIX = 3


def letter_runs(text: Column, shortest: int = 7) -> Column:
    """All runs of ``shortest`` or more Latin letters in ``text``, with A to Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(rf"[A-Za-zÀ-ÿ]{{{shortest},}}+"), F.lit(0))
    # lower() would change the accented letters as well.
    plain = lambda w: F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.transform(runs, plain)


def word_counts(words: DataFrame, shortest: int = 7, rarest: int = 2) -> DataFrame:
    """``word`` and ``n`` of the words in ``words`` that have ``shortest`` letters and occur
    ``rarest`` times or more."""
    long_enough = words.where(F.length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)


def _bigrams(word: Column) -> Column:
    """Places (from 1) and bins of all bigrams of ``word``."""
    bin_of = lambda p: F.pmod(F.xxhash64(F.substring(word, p, F.lit(2))), F.lit(BINS)).cast("int")
    return F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda p: F.struct(p.alias("place"), bin_of(p).alias("bin")))


def _bigram_ranks(counted: DataFrame) -> Column:
    """How common the bigrams of each bin are, as one array in which no two bins are equal."""
    seen = counted.select(F.explode(_bigrams(F.col("word"))["bin"]).alias("bin")).groupBy("bin").agg(F.count("*").alias("n"))
    bins = counted.sparkSession.range(BINS).select(F.col("id").cast("int").alias("bin"))
    ranked = F.struct("bin", (F.coalesce("n", F.lit(0)) * BINS + F.col("bin")).alias("rank"))
    whole = bins.join(seen, "bin", "left").agg(F.array_sort(F.collect_list(ranked))["rank"].alias("ranks"))
    return stored(whole, "bigram-ranks").scalar()


def _with_pivots(counted: DataFrame) -> DataFrame:
    """``counted`` with ``prefix`` (places of its bigrams), the rank of the ``last`` of them, and ``cut``: the
    number of letters before a cut between the two pivots, as near to the middle as they allow."""

    def chosen(grams: Column) -> Column:
        last = F.array_sort(grams["rank"])[PREFIX - 1]
        return F.struct(last.alias("last"), F.filter(grams, lambda g: g["rank"] <= last).alias("prefix"))

    def cheapest_pair(prefix: Column) -> Column:
        # The cheapest pair that ends in a bigram adds it to the cheapest one that ends before it.
        def ending(g: Column) -> Column:
            before = F.filter(prefix, lambda e: e["place"] + 1 < g["place"])
            first = F.array_min(F.transform(before, lambda e: F.struct(e["rank"].alias("rank"), e["place"].alias("place"))))
            pair = F.struct((first["rank"] + g["rank"]).alias("rank"), first["place"].alias("first"), g["place"].alias("second"))
            return F.when(F.size(before) > 0, pair)

        return F.array_min(F.array_compact(F.transform(prefix, ending)))

    grams = F.transform(_bigrams(F.col("word")), lambda g: F.struct(g["place"].alias("place"), F.get("_ranks", g["bin"]).alias("rank")))
    found = counted.withColumn("_ranks", _bigram_ranks(counted)).withColumn("_chosen", bound(grams, chosen))
    found = found.withColumn("_pair", bound(F.col("_chosen.prefix"), cheapest_pair))
    middle = F.floor(F.length("word") / 2).cast("int")
    cut = F.greatest(F.col("_pair.first") + 1, F.least(middle, F.col("_pair.second") - 1))
    return found.select(*counted.columns, F.col("_chosen.last"), F.col("_chosen.prefix.place").alias("prefix"), cut.alias("cut"))


def _parts(cut: Column, side: str) -> Column:
    """The ``start`` or ``end`` of the word up to ``cut``, and of the rest the two letters beside the
    cut and the two farthest from it. A single change in a rest of five letters leaves one of them equal."""
    word, size = F.col("word"), F.length("word")
    start, end = F.substring(word, F.lit(1), cut), F.substring(word, cut + 1, size)
    if side == "start":
        part, beside, far, rest = F.concat(start, F.lit(">")), F.left(end, F.lit(2)), F.right(end, F.lit(2)), size - cut
    else:
        part, beside, far, rest = F.concat(F.lit("<"), end), F.right(start, F.lit(2)), F.left(start, F.lit(2)), cut
    return F.struct(part.alias("part"), beside.alias("beside"), far.alias("far"), rest.alias("rest"))


def near_pairs(counted: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of words that differ by one letter inserted, deleted or replaced, with their
    counts ``a_n`` and ``b_n``; each pair once. Words need four letters or more."""
    words = stored(_with_pivots(counted), "spelling-pivots")
    size, middle = F.length("word"), F.floor(F.length("word") / 2)
    cuts = F.sequence(F.lit(1), size - 1)
    # Cuts of near words lie at most one letter past the middle, unless right beside a pivot.
    starts = F.filter(cuts, lambda c: (c > F.array_min("prefix")) & ((c <= middle + 1) | F.array_contains("prefix", c - 1)))
    ends = F.filter(cuts, lambda c: (c < F.array_max("prefix")) & ((c >= middle - 1) | F.array_contains("prefix", c + 1)))
    index = F.concat(F.transform(starts, lambda c: _parts(c, "start")), F.transform(ends, lambda c: _parts(c, "end")))
    index = words.select("word", "n", "last", size.alias("size"), F.explode(index).alias("p")).select("*", "p.*").drop("p")
    pivots = F.array(_parts(F.col("cut"), "start"), _parts(F.col("cut"), "end"))
    pivots = words.select("word", "n", "last", F.explode(pivots).alias("p"), size.alias("own")).select("*", "p.*").drop("p")
    pivots = pivots.withColumn("size", F.explode(F.array(*(F.col("own") + d for d in (-1, 0, 1)))))
    a, b = pivots.alias("a"), index.alias("b")
    alike = (F.col("a.beside") == F.col("b.beside")) | (F.col("a.far") == F.col("b.far")) | (F.col("a.rest") < 5)
    met = (F.col("a.part") == F.col("b.part")) & (F.col("a.size") == F.col("b.size")) & (F.col("a.last") <= F.col("b.last"))
    near = F.levenshtein("a.word", "b.word", 1) == 1
    found = a.join(b, met & alike & near).select(
        F.array_sort(F.array(F.struct("a.word", "a.n"), F.struct("b.word", "b.n"))).alias("pair")
    )
    found = found.select(F.col("pair")[0]["word"].alias("a"), F.col("pair")[1]["word"].alias("b"), F.col("pair")[0]["n"].alias("a_n"), F.col("pair")[1]["n"].alias("b_n"))
    return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for rows of ``word`` and ``form``: where the chain of forms ends.

    Each round doubles the length of the chains followed. Forms are more common than their
    words, so chains end."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved"))
        further = stored(further, "spelling-roots")
        reached = further.drop("moved")
        if further.where("moved").isEmpty():
            return reached


def variants(counted: DataFrame, times: int = 10) -> DataFrame:
    """``counted`` (``word``, ``n``) with ``n_near``, how many words are one letter away; ``form``, the most
    common of them if it occurs at least ``times`` as often, with its count ``form_n``; and ``root``, where
    following forms ends (the word itself if it has none).

    Ties between forms go to the first in code point order. Words are distinct, not null and of four
    letters or more, as ``word_counts`` gives them; an empty table gives no rows."""
    counted = stored(counted, "spelling-words")
    pairs = stored(near_pairs(counted), "spelling-pairs")
    sides = F.array(*(F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("n")) for x, y in ("ab", "ba")))
    both = pairs.select(F.explode(sides).alias("s")).select("s.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("order"), "near")).alias("best"))
    found = counted.join(best, "word", "left")
    common = -F.col("best.order") >= times * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n"),
    )
    found = stored(found, "spelling-forms")
    ends = _roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
