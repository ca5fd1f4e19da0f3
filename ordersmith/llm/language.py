"""Tell a text's language by how well it compresses beside samples of each language.

For every language some labelled text becomes a raw-content dictionary of the zstandard
compressor. A text is compressed once with each dictionary, piece by piece over its whole
length, and the language that needs the fewest bytes is chosen. If the runner-up needs hardly
more, the choice is marked as not reliable.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.common import send_library

#: Text is compressed in pieces of this many bytes, so a long text gains as much from the
#: dictionary at its end as at its start.
PIECE = 4096
UNKNOWN = "und"
PREDICTION = "lang string, score double, reliable boolean"


def language_samples(
    labelled: DataFrame, texts: int = 800, text_chars: int = 300, key: str = "doc_id"
) -> dict[str, str]:
    """Sample text of each ``lang`` in ``labelled`` (``key``, ``text``, ``lang``).

    A sample joins a passage (``text_chars``) of each of about ``texts`` texts. Hashes pick
    the texts, by ``key``, and the place of the passage, which may lie anywhere in its text. That bounds what the
    driver gathers. Rows without language or text are skipped; repeated rows are picked together."""
    rows = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts / n))))
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003.0
    places = F.greatest(F.length("text") - text_chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("text", key), places).cast("int") + 1
    picked = rows.where(draw < share[F.col("lang")]).select("lang", F.substring("text", start, F.lit(text_chars)).alias("text"))
    samples: dict[str, list[str]] = {lang: [] for lang in counts}
    for r in picked.orderBy("lang", "text").collect():
        samples[r["lang"]].append(r["text"])
    return {lang: "\n".join(found) for lang, found in sorted(samples.items()) if found}


class Classifier:
    """Chooses among languages by compressed size."""

    def __init__(self, samples: dict[str, str], min_margin: float, level: int = 3) -> None:
        self.min_margin = min_margin
        self.compressors = []
        for lang, sample in samples.items():
            raw = sample.lower().encode("utf-8", "surrogatepass")
            known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            self.compressors.append((lang, zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False)))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, relative margin to the runner-up, and whether that is wide enough."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        raw = text.lower().encode("utf-8", "surrogatepass")
        pieces = [raw[i : i + PIECE] for i in range(0, len(raw), PIECE)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in self.compressors)
        if len(sizes) == 1:
            return sizes[0][1], 1.0, True
        margin = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], margin, margin >= self.min_margin


def predicted_language(text: Column, samples: dict[str, str], min_margin: float = 0.02) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1: how many bytes fewer than the runner-up, in
    proportion) and ``reliable`` (false if the score is under ``min_margin``).

    A null text, a text without a letter and any text when there are no samples get ``und``
    and score 0. Ties go to the language first in the alphabet."""
    send_library()

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(samples, min_margin)
        for texts in batches:
            yield pd.DataFrame([classifier.predict(t) for t in texts], columns=["lang", "score", "reliable"])

    return predict(text)
