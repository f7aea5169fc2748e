"""Each corpus operator applied to the tables of one folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geohousing.llm import (decontamination, packing, quality, quality_rules, secrets, sharding, simhash, toxicity, url_filter, vector_codes,
                            whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces placed in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"))


def leaked_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in any document."""
    return decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: numbers, a digest and all places."""
    return secrets.secret_digests(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


#: hosts and paths with a fixed verdict
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page, by rule or by the reputation of its host."""
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    return url_filter.judge_urls(url_filter.outcomes_from_labels(pages, labels), URL_RULES)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 40 shards of nearly equal bytes."""
    return sharding.assign_shards(_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels of two thirds of them."""
    return toxicity.held_out_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rules and the learnt verdict on the wording of every document."""
    return quality_rules.judge_texts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every embedding, and what it loses."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whitening.whitened_vectors(_table(spark, folder, "embeddings"))
