"""Jobs over a folder of Parquet tables, each the whole of ``documents`` or ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import (
    byte_pairs,
    divergence,
    language,
    licenses,
    mixing,
    near_duplicates,
    near_vectors,
    nearest_vectors,
    packing,
    resampling,
    secrets,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from ``labels``."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document and the one to keep of each."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest language of each document."""
    return language.predict_language(_table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def byte_pair_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document's token ids and of what they decode to."""
    return byte_pairs.round_trips(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label that are nearly the same, in groups."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight, and its rank if it is drawn for looking like the texts of ``benchmark``."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and its telling terms."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
