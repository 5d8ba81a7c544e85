"""Runnable text jobs: each takes a session and the folder of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.llm import (
    fingerprints, line_dedup, mixing, near_duplicates, packing, phrases, pseudonyms, quality, repeats, sharding,
    toxicity, url_filter, whitening,
)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def tokenizer_file() -> str:
    """The word-ended vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The key comes from `spark.shipwise.pseudonym.key`; the default is for trials only.
    """
    key = spark.conf.get("spark.shipwise.pseudonym.key", "trial key")
    return pseudonyms.pseudonymise_documents(_read(spark, root, "documents"), key)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048."""
    return packing.pack_documents(_read(spark, root, "documents"), tokenizer_file())


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal mixture, with row counts one apart at most."""
    return sharding.interleaved_shards(_read(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates.near_duplicate_classes(_read(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = quality.judge_quality(_read(spark, root, "documents"))
    return judged.select("row.doc_id", "quality.*")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's url."""
    return url_filter.judge_urls(_read(spark, root, "pages"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return mixing.words_taken(_read(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.judge_toxicity(_read(spark, root, "documents"), _read(spark, root, "labels"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its half-overwritten copy."""
    return fingerprints.fingerprint_documents(_read(spark, root, "documents"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the boilerplate lines of its source."""
    cleaned = line_dedup.drop_boilerplate(_read(spark, root, "documents"))
    return cleaned.select("row.doc_id", "text", "lines_dropped")


def best_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep company most."""
    return phrases.collocations(_read(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier, as a checksum."""
    return repeats.drop_repeats(_read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their four leading components, each of unit variance."""
    return whitening.whiten(_read(spark, root, "embeddings"))
