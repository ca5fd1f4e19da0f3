"""Find and mask personal data: e-mail addresses, IP addresses, card and phone numbers.

Each kind has a strict rule (a pattern and a check, such as a card's checksum) whose matches are
always reported, and a loose pattern for what the rule misses, such as two numbers written
side by side. Labelers then vote on every candidate: its form, a gazetteer (country
calling codes, card issuers, top-level domains), the words before it, its surroundings and its
digits. No labels are needed: expectation maximisation estimates how reliable each labeler
is for each kind, with the strict matches held as true, and the resulting probabilities train a
naive Bayes classifier over features of the span. Loose candidates that it accepts are added.

Everything runs as DataFrame expressions. Training reads only counts of distinct
combinations of votes and features, whose number is bounded by the lists below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.common import bound, running, stored

KINDS = ("email", "ip", "card", "phone")

# A run that failed from its first character fails from every later one, so matches may only
# start at a run's first character or where the last match ended. That keeps the search linear.
_LOCAL = "A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]{{1,64}}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{{1,63}}+(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]{{1,63}}+){{1,4}}+",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\[?\.\]?){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13})(?![0-9])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}(?!\.?[0-9])",
}
#: A text without any of these characters has no match of the kind.
NEEDS = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9]\]?\.", "card": r"[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]"}

BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: What the gazetteer knows: ending domains, card issuers' first digits, calling codes.
KNOWN = {
    "email": r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|at|ch|example|test)$",
    "ip": r"^(?!0|127\.|255\.)[0-9]",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})",
}
#: Words that announce each kind, in English, German, French and Spanish.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|kontakt|correo|courriel|write to)\W*$",
    "ip": r"(?i)\b(?:ip|address|server|host|adresse|servidor)\W*$",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|karte|carte|tarjeta)\W*$",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|telefon|téléphone|teléfono)\W*$",
}
LABELERS = ("form", "gazetteer", "context", "apart", "digits")
#: Words before a span that are searched for cues, in characters.
BEFORE = 24
ROUNDS = 25


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of the strict pattern passes the kind's check."""
    digits = _digits(match)
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^(?:{BYTE_PART}\.){{3}}{BYTE_PART}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its place: ``start`` and ``end`` in characters,
    ``from`` and ``to`` in bytes, and the text ``before`` and ``after`` it."""

    def placed(x: Column) -> Column:
        size = lambda length: F.transform(x["matches"], lambda m, i: length(F.get(x["gaps"], i)) + length(m))
        before = F.struct(*(running(size(f), F.lit(0), lambda a, b: a + b).alias(n) for n, f in (("chars", F.length), ("bytes", F.octet_length))))

        def described(match: Column, i: Column, b: Column) -> Column:
            gap = F.get(x["gaps"], i)
            start, first = F.get(b["chars"], i) + F.length(gap), F.get(b["bytes"], i) + F.octet_length(gap)
            return F.struct(
                start.alias("start"), (start + F.length(match)).alias("end"), first.alias("from"), (first + F.octet_length(match)).alias("to"),
                match.alias("match"), F.right(gap, F.lit(BEFORE)).alias("before"), F.left(F.get(x["gaps"], i + 1), F.lit(1)).alias("after"),
            )

        return bound(before, lambda b: F.transform(x["matches"], lambda m, i: described(m, i, b)))

    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bound(F.struct(gaps.alias("gaps"), matches.alias("matches")), placed)


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, in order of place.

    Both are sorted together. A span is free if all others that start before it have ended, and the next
    one starts after it."""
    last = F.lit(2**31 - 1)

    def free(both: Column) -> Column:
        ended = running(F.transform(both, lambda s: F.when(s["other"], s["end"]).otherwise(0)), F.lit(0), F.greatest)
        starts = F.transform(both, lambda s: F.when(s["other"], s["start"]).otherwise(last))
        following = F.reverse(running(F.reverse(starts), last, F.least))

        def chosen(x: Column) -> Column:
            clear = lambda s, i: ~s["other"] & (F.get(x["ended"], i) <= s["start"]) & (F.get(x["following"], i + 1) >= s["end"])
            return F.filter(both, clear)["span"]

        return bound(F.struct(ended.alias("ended"), following.alias("following")), chosen)

    entry = lambda s, other: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(other).alias("other"), s.alias("span"))
    both = F.concat(F.transform(spans, lambda s: entry(s, False)), F.transform(others, lambda s: entry(s, True)))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bound(F.array_sort(both), free)).otherwise(spans)


def _described(kind: str, span: Column, strict: bool) -> Column:
    """A span with its labelers' votes and its features."""
    match, digits = span["match"], _digits(span["match"])
    plausible = {
        "email": ~match.rlike(r"^[.]|\.\.|@-"),
        "ip": match.rlike(rf"^(?:{BYTE_PART}\[?\.\]?){{3}}{BYTE_PART}$"),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 13),
    }[kind]
    votes = (
        match.rlike(f"^(?:{LOOSE[kind]})$") | match.rlike(f"^(?:{STRICT['email']})$" if kind == "email" else "^$"),
        match.rlike(KNOWN[kind]),
        span["before"].rlike(CUES[kind]),
        ~span["before"].rlike(r"[\p{L}\p{N}]$") & ~span["after"].rlike(r"^[\p{L}\p{N}]"),
        plausible,
    )
    features = F.array(
        F.concat(F.lit("length "), F.least(F.length(match) / 4, F.lit(8)).cast("int")),
        F.concat(F.lit("digits "), F.least(F.length(digits), F.lit(20))),
        F.concat(F.lit("signs "), F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace(match, r"[^ ().@+\[\]-]", ""), ""))), "")),
        *(F.concat(F.lit(f"{name} "), vote.cast("string")) for name, vote in zip(LABELERS[1:], votes[1:], strict=True)),
    )
    return F.struct(
        F.lit(kind).alias("kind"),
        *(span[c].alias(c) for c in ("start", "end", "from", "to")),
        F.lit(strict).alias("strict"),
        F.array(*(v.cast("int") for v in votes)).alias("votes"),
        features.alias("features"),
    )


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_candidates``: strict matches, and loose ones that overlap none of them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    for kind in KINDS:
        present = text.rlike(NEEDS[kind])
        strict = F.filter(located(text, STRICT[kind]), lambda s: _holds(kind, s["match"]))
        docs = docs.withColumn(f"_{kind}", F.when(present, strict))
        docs = docs.withColumn(f"_loose_{kind}", F.when(present, located(text, LOOSE[kind])))
    docs = docs.withColumn("_strict", F.flatten(F.array_compact(F.array(*(f"_{k}" for k in KINDS)))))
    parts = []
    for kind in KINDS:
        parts.append(F.transform(f"_{kind}", lambda s: _described(kind, s, True)))
        parts.append(F.transform(apart(F.col(f"_loose_{kind}"), F.col("_strict")), lambda s: _described(kind, s, False)))
    docs = docs.withColumn("_candidates", F.flatten(F.array_compact(F.array(*parts))))
    return docs.drop("_strict", *(f"_{k}" for k in KINDS), *(f"_loose_{k}" for k in KINDS))


def _chance(reliability: Column, row: Column) -> Column:
    """Probability that a candidate with these votes is personal data; 1 for strict matches."""
    odds = F.log(reliability["prior"] / (1 - reliability["prior"]))
    for j in range(len(LABELERS)):
        yes, no = reliability["true"][j], reliability["false"][j]
        odds = odds + F.when(row["votes"][j] == 1, F.log(yes / no)).otherwise(F.log((1 - yes) / (1 - no)))
    return F.when(row["strict"], F.lit(1.0)).otherwise(1 / (1 + F.exp(-odds)))


def reliabilities(evidence: DataFrame) -> DataFrame:
    """Per ``kind``: the ``prior`` share of true candidates, and how often each labeler
    agrees to ``true`` and to ``false`` ones.

    ``evidence`` counts candidates (``n``) by ``kind``, ``strict`` and ``votes``."""
    rows = F.collect_list(F.struct("votes", "strict", F.col("n").cast("double").alias("n")))

    def total(rows: Column, value) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda a, r: a + value(r))

    def renew(rows: Column) -> Column:
        all_n, true_n = total(rows, lambda r: r["n"]), total(rows, lambda r: r["n"] * r["p"])
        said = [total(rows, lambda r: r["n"] * r["p"] * r["votes"][j]) for j in range(len(LABELERS))]
        missaid = [total(rows, lambda r: r["n"] * (1 - r["p"]) * r["votes"][j]) for j in range(len(LABELERS))]
        # One imagined vote each way keeps every rate between 0 and 1.
        return F.struct(
            ((true_n + 1) / (all_n + 2)).alias("prior"),
            F.array(*((s + 1) / (true_n + 2) for s in said)).alias("true"),
            F.array(*((s + 1) / (all_n - true_n + 2) for s in missaid)).alias("false"),
        )

    def improve(now: Column, _: Column) -> Column:
        weighed = F.transform(
            "rows", lambda r: F.struct(r["votes"].alias("votes"), r["n"].alias("n"), _chance(now, r).alias("p"))
        )
        return bound(weighed, renew)

    many = lambda share: F.array(*[F.lit(share)] * len(LABELERS))
    start = F.struct(F.lit(0.5).alias("prior"), many(0.8).alias("true"), many(0.3).alias("false"))
    learned = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, improve)
    return evidence.groupBy("kind").agg(rows.alias("rows")).select("kind", learned.alias("learned"))


def classifier(candidates: DataFrame) -> DataFrame:
    """One row with ``weights``: the log odds of each kind and of each of its features."""
    span = candidates.select(F.explode("_candidates").alias("s")).select("s.kind", "s.strict", "s.votes", "s.features")
    evidence = stored(span.groupBy(*span.columns).agg(F.count("*").alias("n")), "pii-evidence")
    trained = reliabilities(evidence.groupBy("kind", "strict", "votes").agg(F.sum("n").alias("n")))
    judged = evidence.join(trained, "kind").withColumn("p", _chance(F.col("learned"), F.struct("strict", "votes")))
    sums = (F.sum(F.col("n") * F.col("p")) + 0.5, F.sum(F.col("n") * (1 - F.col("p"))) + 0.5)
    kinds = judged.groupBy("kind").agg(sums[0].alias("yes"), sums[1].alias("no"))
    features = judged.withColumn("feature", F.explode("features")).groupBy("kind", "feature")
    features = features.agg(sums[0].alias("f_yes"), sums[1].alias("f_no")).join(kinds, "kind")
    weight = F.log((F.col("f_yes") / (F.col("yes") + 1)) / (F.col("f_no") / (F.col("no") + 1)))
    entries = features.select(F.concat_ws(" ", "kind", "feature").alias("key"), weight.alias("value")).union(
        kinds.select("kind", F.log(F.col("yes") / F.col("no")))
    )
    return entries.agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("weights"))


def with_spans(docs: DataFrame, threshold: float = 0.5, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``spans``: an array of ``kind``, ``start``, ``end`` (characters, end
    exclusive), ``from``, ``to`` (bytes) and ``strict``, by kind and place.

    Without ``keep_text`` the text is left out of the result. Null and empty texts have no spans. Repeated
    rows get equal spans. The work for one text grows nearly in proportion to its length."""
    found = with_candidates(docs)
    found = stored(found if keep_text else found.drop("text"), "pii-candidates")
    weights = stored(classifier(found), "pii-classifier").scalar()

    def accepted(s: Column) -> Column:
        parts = F.transform(s["features"], lambda f: F.coalesce(F.element_at("_weights", F.concat_ws(" ", s["kind"], f)), F.lit(0.0)))
        odds = F.aggregate(parts, F.element_at("_weights", s["kind"]), lambda a, x: a + x)
        return s["strict"] | (1 / (1 + F.exp(-odds)) >= threshold)

    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    kept = F.transform(
        F.filter("_candidates", accepted),
        lambda s: F.struct(rank(s).alias("rank"), *(s[c].alias(c) for c in ("start", "end", "from", "to", "kind", "strict"))),
    )
    spans = F.transform(F.array_sort(kept), lambda s: s.dropFields("rank"))
    return found.withColumn("_weights", weights).withColumn("spans", spans).drop("_weights", "_candidates")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans are replaced together, under the name of the first."""

    def replaced(x: Column) -> Column:
        between = lambda start, end: F.substring(x["raw"], start + 1, end - start).cast("string")

        def piece(s: Column, i: Column) -> Column:
            done, mark = F.get(x["done"], i), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.when(s["from"] >= done, F.concat(between(done, s["from"]), mark)).otherwise("")

        return F.concat(F.array_join(F.transform(x["spans"], piece), ""), between(F.element_at(x["done"], -1), F.length(x["raw"])))

    def prepared(ordered: Column) -> Column:
        done = running(ordered["to"], F.lit(0), F.greatest)
        return F.struct(ordered.alias("spans"), done.alias("done"), text.cast("binary").alias("raw"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("from", "to", "kind")))))
    return F.when(F.size(spans) > 0, bound(bound(ordered, prepared), replaced)).otherwise(text)
