"""Cleans a corpus for language-model training, from raw documents to token ids.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is written
and read again before the next stage. ``folder`` holds ``documents.parquet`` and
``benchmark.parquet``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import byte_bpe, decontaminate, line_rules, near_dedup, substring_dedup
from ledgerloom.session import new_run_folder


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` counted again."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that are no running text, and documents that fail or lose too much."""
    cleaned = line_rules.clean_lines(docs).where("kept")
    return _with_text(cleaned.withColumn("text", F.col("clean_text")), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id in each class of near duplicates."""
    first = near_dedup.near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that an earlier document holds; documents without other words go."""
    cleaned = substring_dedup.remove_repeats(docs, layout=True).where("n_words > n_removed")
    return _with_text(cleaned, docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.mark_passages(docs, benchmark).where("n_hit = 0").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    encoded = byte_bpe.decode(byte_bpe.encode(docs))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "source", "lang", "tokens", "n_tokens", exact.alias("exact"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
