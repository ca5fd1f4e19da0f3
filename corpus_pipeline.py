"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mask, encode.

``STAGES`` lists the steps in order. Each takes the documents that the step before it kept and
returns those that it keeps, with the same columns; the last one returns tokens. ``run`` applies
them all, storing every step's result, so that a failure repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import bpe, decontamination, pii, quality, simhash
from ordersmith.llm.common import on_columns, stored
from ordersmith.llm.jobs import table, vocabulary_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = table(spark, data_dir, "labels")
    return on_columns(docs, ["doc_id", "text", "lang"], lambda d: quality.judged(d, labels).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    benchmark = table(spark, data_dir, "benchmark")
    search = lambda d: decontamination.with_passages(d, benchmark).where("not contaminated")
    return on_columns(docs, ["doc_id", "text"], search)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    mask = lambda d: pii.with_spans(d).withColumn("text", pii.masked(F.col("text"), F.col("spans")))
    masked = on_columns(docs, ["doc_id", "text"], mask)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", "lang", "source", bpe.encoded(F.col("text"), vocabulary_path()).alias("token_ids"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
