"""Quality rules whose cutoffs are certified on labelled documents.

Every text gets a few signals, each a percentage that is high in junk. A cutoff on a signal
is used only if labelled documents prove that it rejects few good ones: for each stratum
(language by default) and signal, cutoffs are tested from the most lenient down, each with an
exact binomial test of "the share of good documents above this cutoff is at least the allowed
one", until one fails. The error level is split over all strata and signals, so that with
probability ``1 - error`` no stratum loses more than ``max_false_rejection`` of its good
documents. Among the certified cutoffs the one with the fewest wrong verdicts on the labels is
applied. A stratum with too few labels gets no cutoff and only the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.common import WHITE_SPACE, bound, split_words, stored

SYMBOL = "[#*$%&|<>]"
CAPITAL = "[A-Z]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PCT = 30
#: Columns that ``with_signals`` adds and the rules judge.
SIGNALS = ("symbol_pct", "capital_pct", "dup_line_pct", "repeat_pct")
#: Candidate cutoffs lie this many percent apart.
STEP = 5


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs at least twice.

    Runs are compared by a 64-bit hash. Only texts with an equal pair are sorted."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def twice(runs: Column) -> Column:
            same = F.filter(
                runs,
                lambda r, i: (r["h"] == F.get(runs, i - 1)["h"]) | (r["h"] == F.get(runs, i + 1)["h"]),
            )
            return F.aggregate(
                F.sort_array(F.transform(same, lambda r: r["at"])),
                F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                lambda a, at: F.struct((a["n"] + F.least(F.lit(window), at - a["last"])).alias("n"), at.alias("last")),
                lambda a: a["n"],
            )

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(placed, twice))

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(window))))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= window, 0).otherwise(bound(hashed, lambda w: bound(runs(w), covered)))


def with_signals(docs: DataFrame) -> DataFrame:
    """``docs`` with its counts, signals and ``base_failed``; a null text counts as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are
    longs. Columns of the same names are replaced."""
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    lines = F.filter(F.split(text, "\n", -1), has_word)
    facts = bound(
        split_words(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    line_facts = bound(
        lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))
    )
    pct = lambda part, whole: F.coalesce(100 * F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    out = docs.withColumns(
        {
            "_words": facts,
            "_lines": line_facts,
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit(CAPITAL)).cast("long"),
        }
    )
    out = out.withColumns(
        {
            "n_words": F.col("_words.n_words").cast("long"),
            "word_chars": F.col("_words.word_chars").cast("long"),
            "n_repeat_words": F.col("_words.n_repeat_words").cast("long"),
            "n_lines": F.col("_lines.n").cast("long"),
            "n_dup_lines": F.col("_lines.dup").cast("long"),
        }
    ).drop("_words", "_lines")
    return out.withColumns(
        {
            "symbol_pct": pct("n_symbols", "word_chars"),
            "capital_pct": pct("n_capitals", "word_chars"),
            "dup_line_pct": pct("n_dup_lines", "n_lines"),
            "repeat_pct": pct("n_repeat_words", "n_words"),
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words")),
        }
    )


def at_most(k: Column, n: Column, share: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` draws that each hit with ``share``."""
    beta = F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        F.lit(1.0 - share),
        (n - k).cast("double"),
        (k + 1).cast("double"),
    )
    return F.when(k >= n, F.lit(1.0)).otherwise(beta.cast("double"))


def certified_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """One row per stratum and signal: the cutoff above which documents are rejected.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is no label). A document
    labelled twice counts once, with its lower label. Documents that fail the base rules
    prove nothing about the cutoffs and are left out."""
    judged = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    pool = signals.where(~F.col("base_failed")).select("doc_id", F.col(stratum).alias("stratum"), *SIGNALS)
    each = F.explode(F.array(*(F.struct(F.lit(s).alias("signal"), F.col(s).alias("pct")) for s in SIGNALS)))
    bins = (
        pool.join(judged, "doc_id")
        .select("stratum", "quality", each.alias("s"))
        # The highest candidate below the value: the document is above it and all lower ones.
        .groupBy("stratum", "s.signal", (F.ceil(F.col("s.pct") / STEP) * STEP - STEP).alias("below"))
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    )
    bins = stored(bins, "quality-bins")
    tests = bins.select("stratum", "signal").distinct().agg(F.count("*").alias("n"))
    grid = bins.groupBy("stratum", "signal").agg(
        F.sum("good").alias("n_good"),
        F.sum("bad").alias("n_bad"),
        F.collect_list(F.struct("below", "good", "bad")).alias("bins"),
    )
    above = lambda what: F.aggregate(
        F.filter("bins", lambda b: b["below"] >= F.col("cutoff")), F.lit(0).cast("long"), lambda a, b: a + b[what]
    )
    grid = grid.withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(STEP))))
    grid = grid.withColumns({"lost": above("good"), "caught": above("bad")})
    p = at_most(F.col("lost"), F.col("n_good"), max_false_rejection / len(SIGNALS))
    stricter = Window.partitionBy("stratum", "signal").orderBy(F.desc("cutoff"))
    wrong = F.col("lost") + F.col("n_bad") - F.col("caught")
    return (
        grid.withColumn("p", F.max(p).over(stricter))
        .where(F.col("p") <= error / tests.scalar())
        .groupBy("stratum", "signal")
        .agg(F.min_by("cutoff", F.struct(wrong, -F.col("cutoff"))).alias("cutoff"))
    )


def judged(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error: float = 0.05,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with counts, signals, ``base_failed`` and ``kept``.

    ``kept`` is false for documents that fail the base rules or exceed a certified cutoff of
    their stratum. Without ``keep_text`` the text is left out of the result. Rows with a null stratum form one of their own. Repeated rows get equal
    verdicts; an empty table gives an empty result."""
    signals = with_signals(docs)
    signals = stored(signals if keep_text else signals.drop("text"), "quality-signals")
    cutoffs = certified_cutoffs(signals, labels, stratum, max_false_rejection, error)
    rules = cutoffs.groupBy("stratum").agg(
        *(F.min(F.when(F.col("signal") == s, F.col("cutoff"))).alias(f"max_{s}") for s in SIGNALS)
    )
    rules = stored(rules, "quality-rules")
    exceeds = F.lit(False)
    for s in SIGNALS:
        exceeds = exceeds | F.coalesce(F.col(s) > F.col(f"max_{s}"), F.lit(False))
    return (
        signals.join(rules, signals[stratum].eqNullSafe(rules["stratum"]), "left")
        .withColumn("kept", ~F.col("base_failed") & ~exceeds)
        .drop(rules["stratum"])
    )
