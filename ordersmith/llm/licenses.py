"""Find license texts and notices in documents, whole or with small changes.

Every run of ``GRAM`` words of a document is hashed, and those that any license template may hold are
joined by Spark to the runs of the templates. A hit votes for the *diagonal* on which the template would have to lie:
position in the document minus position in the template. An unchanged copy puts all its votes
on one diagonal; inserted or missing words shift the rest to diagonals nearby, which are
merged. A span counts if it then covers enough of the template.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.common import bound, send_library, stored

GRAM = 3
#: Diagonals at most this far apart belong to one span.
SLACK = 6
#: Share of a template's word runs that a span must hold; a notice of fewer than ``SHORT`` runs
#: may have one word changed, added or missing, but not in a license's name.
COVERED = 0.7
SHORT = 20
#: Runs of the templates are marked in this many bins, which bounds the table of marks for any templates.
BINS = 1 << 16

#: Exact phrases and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Names in notices. A changed word in them makes another license.
NAMES = (
    "the MIT License", "Apache License, Version 2.0", "GNU General Public License, version 2", "GNU General Public License, version 3",
    "CC BY-NC 4.0", "CC BY-SA 4.0", "CC BY 4.0", "Creative Commons Attribution-NonCommercial 4.0",
    "Creative Commons Attribution-ShareAlike 4.0", "Creative Commons Attribution 4.0", "All rights reserved",
)
#: License notices as their authors word them.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "Released under the MIT License",
        "Licensed under the MIT License",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.",
    ),
    "apache-2": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0.",
    ),
    "gpl-2": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
        "Licensed under the GNU General Public License, version 2",
    ),
    "gpl-3": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        "Licensed under the GNU General Public License, version 3",
    ),
    "mpl-2": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "all-rights-reserved": ("All rights reserved. No part of this publication may be reproduced",),
}


def license_words(text: Column) -> Column:
    """Words of ``text`` with A to Z in lower case; other ASCII signs separate words."""
    text = F.coalesce(text, F.lit(""))
    # lower() would also turn the Kelvin sign and a dotted capital I into ASCII letters.
    plain = F.lower(F.regexp_replace(text, "[İK]", "ı"))
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")


def _run(hashes: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(hashes, at + k) for k in range(GRAM)))


def _run_starts(hashes: Column) -> Column:
    return F.when(F.size(hashes) >= GRAM, F.sequence(F.lit(0), F.size(hashes) - GRAM)).otherwise(F.array().cast("array<int>"))


def word_hashes(text: Column) -> Column:
    """A hash of every word of ``text``, in order."""
    return F.transform(license_words(text), lambda w: F.xxhash64(w))


def word_runs(text: Column) -> Column:
    """Hashes of all runs of ``GRAM`` consecutive words, in order."""
    return bound(word_hashes(text), lambda h: F.transform(_run_starts(h), lambda i: _run(h, i)))


def templates(df: DataFrame) -> DataFrame:
    """Template positions by hash, from rows of ``label``, ``text`` and ``exact``.

    An exact template must occur unchanged; every template needs ``GRAM`` words or more."""
    runs = df.select(
        F.xxhash64("label", "text", "exact").alias("template"), "label", "exact",
        word_hashes(F.col("text")).alias("words"), word_runs(F.col("text")).alias("runs"),
    )
    named = F.concat(*(word_runs(F.lit(name)) for name in NAMES))
    return runs.select(
        "template", "label", "exact", "words", F.array_intersect("runs", named).alias("named"), F.size("runs").alias("n_runs"),
        F.posexplode("runs").alias("place", "run"),
    )


def _marks(known: DataFrame) -> Column:
    """Whether each bin holds a run of a template, as one array."""
    used = known.select(F.pmod("run", F.lit(BINS)).alias("id")).distinct().withColumn("used", F.lit(True))
    bins = known.sparkSession.range(BINS).join(used, "id", "left")
    marks = F.array_sort(F.collect_list(F.struct("id", F.coalesce("used", F.lit(False)).alias("used"))))["used"]
    return stored(bins.agg(marks.alias("marks")), "license-marks").scalar()


def _places(hashes: Column, marks: Column) -> Column:
    """Runs that a template may hold: place, hash, and the words ``near``, which start at word ``since``."""

    def described(i: Column) -> Column:
        since = F.greatest(i - GRAM, F.lit(0))
        near = F.slice(hashes, since + 1, i - since + 2 * GRAM)
        return F.struct(i.alias("at"), _run(hashes, i).alias("run"), since.alias("since"), near.alias("near"))

    return F.transform(F.filter(_run_starts(hashes), lambda i: F.get(marks, F.pmod(_run(hashes, i), F.lit(BINS)).cast("int"))), described)


def nearly_holds(words: list[int], notice: list[int]) -> bool:
    """Whether ``notice`` lies in ``words`` with at most one word changed, added or missing."""
    row = [0] * (len(words) + 1)
    for i, wanted in enumerate(notice, 1):
        new = [i]
        for j, word in enumerate(words):
            new.append(min(row[j] + (word != wanted), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row) <= 1


def _changed_in_one_word(spans: DataFrame, known: DataFrame) -> DataFrame:
    """Those of ``spans`` of short notices around which the text has all but one word.

    One change breaks ``GRAM`` runs in a row at most, so the words near the others hold all of the notice."""
    send_library()
    near = F.pandas_udf(lambda words, notice: pd.Series([nearly_holds(list(w), list(n)) for w, n in zip(words, notice, strict=True)], dtype=bool), "boolean")
    notices = known.select("template", F.col("words").alias("notice"), "named").dropDuplicates(["template"])
    spans = spans.join(notices, "template").where(F.size(F.array_except("named", "runs")) == 0)
    return spans.where(near("near", "notice")).drop("notice", "named")


def own_templates(spark) -> DataFrame:
    """The phrases and notices above."""
    rows = [(label, phrase, True) for phrase, label in PHRASES.items()]
    rows += [(label, text, False) for label, texts in NOTICES.items() for text in texts]
    return templates(spark.createDataFrame(rows, "label string, text string, exact boolean"))


def license_spans(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Where templates lie in ``docs`` (``doc_id``, ``text``): one row per document, template
    and span, with ``first`` and ``last`` word, ``score`` (share of the template found),
    ``label`` and ``exact``.

    ``text_hash`` tells texts with the same ``doc_id`` apart; repeated rows count once."""
    known = stored(known, "license-templates")
    hashed = docs.withColumn("marks", _marks(known)).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), bound(word_hashes(F.col("text")), lambda h: _places(h, F.col("marks"))).alias("places")
    )
    places = hashed.select("doc_id", "text_hash", F.explode("places").alias("p")).select("doc_id", "text_hash", "p.*")
    key = ["doc_id", "text_hash", "template"]
    short = ~F.col("exact") & (F.col("n_runs") < SHORT)
    votes = (
        places.join(known.drop("words", "named"), "run")
        .groupBy(*key, "label", "exact", "n_runs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"), F.collect_set("run").alias("runs"), F.min("at").alias("first"), F.max("at").alias("last"),
             F.collect_list(F.when(short, F.struct("since", "near"))).alias("near"))
    )
    # Exact templates are not merged: each full diagonal is a place of its own.
    along = Window.partitionBy(key).orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > SLACK)
    votes = votes.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
    merged = votes.withColumn("span", F.sum("starts").over(along))
    spans = merged.groupBy(*key, "label", "exact", "n_runs", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
        F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"),
        F.min("first").alias("first"),
        (F.max("last") + GRAM - 1).alias("last"),
        F.flatten(F.collect_list("near")).alias("near"),
    )
    # The words near all runs of a span, each once and in order.
    numbered = F.transform("near", lambda n: F.transform(n["near"], lambda w, i: F.struct((n["since"] + i).alias("at"), w.alias("word"))))
    spans = spans.withColumn("near", F.array_sort(F.array_distinct(F.flatten(numbered)))["word"])
    needed = F.when(F.col("exact") | short, F.col("n_runs")).otherwise(F.col("n_runs") * COVERED)
    # One word is part of at most ``GRAM`` runs.
    changed = short & (F.col("found") < F.col("n_runs")) & (F.col("found") >= F.col("n_runs") - GRAM)
    spans = stored(spans.where((F.col("found") >= needed) | changed), "license-spans")
    found = spans.where(~changed).unionByName(_changed_in_one_word(spans.where(changed), known))
    return found.withColumn("score", F.col("found") / F.col("n_runs")).drop("found", "n_runs", "span", "runs", "near")


#: Columns that ``with_licenses`` adds.
ADDED = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def with_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_base`` (places of exact phrases), ``first_word`` and
    ``last_word`` (the smallest and largest word number at which one starts, else null),
    ``base_labels`` and ``labels`` (sorted arrays) and ``score`` (the best span's, else 0).

    Null and empty texts have no words and no labels. Repeated rows get equal results. Columns of ``docs``
    with these names are replaced."""
    spans = license_spans(docs, known if known is not None else own_templates(docs.sparkSession))
    base = F.when(F.col("exact"), F.col("first"))
    notice = F.when(~F.col("exact"), F.struct("label", "score", "first", "last"))
    found = spans.groupBy(F.col("doc_id").alias("_id"), "text_hash").agg(
        F.count(base).alias("n_base"),
        F.min(base).cast("long").alias("first_word"),
        F.max(base).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        F.collect_set(notice).alias("_notices"),
        F.max("score").alias("score"),
    )
    # Versions of a license resemble each other: of notices in one place the best match counts.
    beaten = lambda n: F.exists(
        "_notices", lambda o: (o["score"] > n["score"]) & (o["first"] <= n["last"]) & (n["first"] <= o["last"])
    )
    best = F.transform(F.filter("_notices", lambda n: ~beaten(n)), lambda n: n["label"])
    found = found.withColumn("labels", F.array_sort(F.array_union("base_labels", best))).drop("_notices")
    kept = [c for c in docs.columns if c not in ADDED]
    docs = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.size(license_words(F.col("text"))).cast("long").alias("n_words"), F.xxhash64("text").alias("hash")
    )
    none = F.array().cast("array<string>")
    joined = docs.join(found, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("text_hash")), "left")
    filled = {"n_base": F.lit(0), "base_labels": none, "labels": none, "score": F.lit(0.0)}
    return joined.select("row.*", *(F.coalesce(c, filled[c]).alias(c) if c in filled else F.col(c) for c in ADDED))
