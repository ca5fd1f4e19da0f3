"""Entry points: each takes ``(spark, data_dir)`` and runs one text operator over a whole table.

``data_dir`` holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import bpe, decontamination, extraction, language, licenses, nearest, pii, quality, sharding, simhash, vectors, warc
from ordersmith.session import run_folder
from ordersmith.sources.raw import table_path

SHARDS = 8


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path() -> str:
    """The vocabulary used by default, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    judged = quality.judged(docs, table(spark, data_dir, "labels"), keep_text=False)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", *quality.SIGNALS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    placed = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    numbered = sharding.with_slots(placed, "doc_id", ["text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "passages",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id in its group of near-duplicates."""
    found = simhash.grouped(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = extraction.with_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded
    from them."""
    coded = bpe.round_trip(F.col("text"), vocabulary_path()).alias("coded")
    docs = table(spark, data_dir, "documents").select("doc_id", coded).select("doc_id", "coded.*")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of strict matches by kind, and all spans as
    ``kind:start:end``."""
    found = pii.with_spans(table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(written(strict).cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.with_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = [F.array_join(c, ",").alias(c) for c in ("base_labels", "labels")]
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", *joined, "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages as an archive and describe each record as read back from it."""
    path = run_folder(spark, "archive")
    warc.write_archive(table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id",
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        F.regexp_extract("refers", r"^urn:page:(-?[0-9]+):", 1).try_cast("long").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the samples."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2)
    samples = language.language_samples(docs.where("not held_out"))
    found = docs.withColumn("found", language.predicted_language(F.col("text"), samples))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.reliable")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one, by inner product."""
    rows = vectors.whole_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest.nearest(rows.where("id % 50 = 0"), rows, k=5)
