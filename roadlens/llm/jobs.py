"""The corpus operators applied to the tables in a folder, with production settings.

Each job takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (centroids, decontaminate, divergence, nearest, phrases, pieces, pii, quality, repeats,
                          secrets, simhash, token_counts)
from roadlens.llm.frames import table


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    return token_counts.token_counts(table(spark, base, "documents"), limit=1024)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials and keys in every document, with their places."""
    return secrets.secret_report(table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, also reworded."""
    return decontaminate.contaminated(table(spark, base, "documents"), table(spark, base, "benchmark"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest.nearest_vectors(table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return repeats.without_repeats(table(spark, base, "documents")).drop("kept")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return simhash.near_duplicate_groups(table(spark, base, "documents"), shingle=3, distance=2)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score of every document, learned from the labels."""
    return quality.quality_scores(table(spark, base, "documents"), table(spark, base, "labels"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document as vocabulary pieces, checked by decoding."""
    return pieces.encoded(table(spark, base, "documents"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document, with its places."""
    return pii.personal_report(table(spark, base, "documents"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each of them."""
    return divergence.source_divergence(table(spark, base, "documents"), min_docs=10, top=10)


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's cluster and distance, and a digest of the cluster's centroid."""
    found = centroids.centroid_clusters(table(spark, base, "embeddings"), clusters=8, rounds=10, seed=3)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def repeated_phrases(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document repeat earlier text, and a digest of the words left."""
    found = phrases.without_repeated_phrases(table(spark, base, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
