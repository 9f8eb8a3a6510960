"""Queries that run the corpus operators with production settings on the tables in a dataset directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
)

from spokehouse.llm.corpus import read_table
from spokehouse.llm.decontamination import with_contamination
from spokehouse.llm.line_dedup import drop_repeated_lines
from spokehouse.llm.mixing import Mixture, with_copies
from spokehouse.llm.near_duplicates import near_duplicate_groups
from spokehouse.llm.quality import BASE_RULES, with_quality
from spokehouse.llm.sharding import assign_shard, with_shards
from spokehouse.llm.surrogates import replace_personal_data
from spokehouse.llm.token_counts import default_vocabulary_path, length_histogram

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), budget_factor=1.5, max_epochs=2)
N_SHARDS = 8

SURROGATE_KEY = "spark.spokehouse.surrogateSecret"
"""Spark session config key for the secret used to generate surrogates."""

logger = logging.getLogger(__name__)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, verbatim or with changed names and numbers, and list the items."""
    flagged = with_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "coverage", "reparameterised"
    )


def token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with each length's quantile and tokens retained at that limit."""
    return length_histogram(
        read_table(spark, sf_dir, "documents"), default_vocabulary_path()
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic quality signals, its failed rules and whether it passes the quality filter."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = with_quality(read_table(spark, sf_dir, "documents"))
    return scored.select("doc_id", *signal_columns, base_failed, "kept", "failed_rules")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near-duplicates of an earlier line in the corpus."""
    return drop_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the secret configured under ``SURROGATE_KEY``."""
    key = spark.conf.get(SURROGATE_KEY, None)
    if not key:
        logger.warning(
            "%s is not set: these surrogates use a public key and are only fit for a trial",
            SURROGATE_KEY,
        )
    return replace_personal_data(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"),
        key or "trial run",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mixture, with its source's size and target."""
    mixed = with_copies(read_table(spark, sf_dir, "documents"), TRAINING_MIXTURE)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot and post-sharding text checksum, plus its shard if one more were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return with_shards(read_table(spark, sf_dir, "documents"), N_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard(col("doc_id"), N_SHARDS + 1).alias("grown_shard"),
    )
