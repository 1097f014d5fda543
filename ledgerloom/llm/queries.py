"""The text operators applied to whole stored tables, with production parameters.

Each query takes ``(spark, folder)``, where the folder holds ``documents.parquet`` and, for
some, ``labels.parquet`` or ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    byte_bpe,
    decontaminate,
    language_id,
    licenses,
    line_rules,
    near_dedup,
    ngram_lm,
    ranked_search,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)

SHARDS = 8


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*(columns or ("doc_id", "text")))


def _fold(folds: int):
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity, grade and verdict for each document, learned from the labels."""
    docs = _documents(spark, folder)
    model = toxicity.learn_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_severity(docs, model).select("doc_id", "severity", "grade", "toxic")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, from profiles of four fifths of them."""
    docs = _documents(spark, folder, "doc_id", "text", "lang").withColumn("held_out", _fold(5) == 0)
    profiles = language_id.learn_profiles(docs.where("not held_out"))
    return language_id.identify_languages(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a gapless slot for each document, with shard sizes at most one row apart."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text facts and a verdict for each document, after its lines are cleaned."""
    return line_rules.clean_lines(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in each document."""
    marked = decontaminate.mark_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence family of each document, by its notices."""
    docs = _documents(spark, folder)
    return licenses.find_licenses(docs, licenses.learn_notices(docs))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-equal documents that each document belongs to."""
    return near_dedup.near_duplicates(_documents(spark, folder))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and the documents that near ones lead to."""
    return simhash.near_fingerprints(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document under 13-word windows that an earlier document holds, cut out."""
    cleaned = substring_dedup.remove_repeats(_documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, and the bytes that they decode to, as digests."""
    encoded = byte_bpe.encode(_documents(spark, folder))
    return byte_bpe.decode(encoded.select("doc_id", "tokens", "n_tokens")).select(
        "doc_id", "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    docs = _documents(spark, folder).withColumn("held_out", _fold(7) == 2).withColumn("learn", ~F.col("held_out"))
    return ngram_lm.score_texts(docs, "learn").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
