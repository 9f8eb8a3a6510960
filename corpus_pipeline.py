"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All stages except the last
preserve the input columns, regardless of their names. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm.corpus import read_table
from spokehouse.llm.decontamination import drop_contaminated
from spokehouse.llm.mixing import mix_sources
from spokehouse.llm.near_duplicates import drop_near_duplicates
from spokehouse.llm.quality import drop_low_quality
from spokehouse.llm.queries import (
    MAX_BIT_DISTANCE,
    N_SHARDS,
    SHINGLE_WORDS,
    TRAINING_MIXTURE,
)
from spokehouse.llm.sharding import with_shards
from spokehouse.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Duplicates are kept or dropped together."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the dataset's benchmark table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the word count.

    Upsampled rows keep their ``doc_id``. Duplicate input rows are sampled identically, and null and empty texts
    count as zero words.
    """
    return mix_sources(docs, TRAINING_MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` by id (nulls included) and a unique ``slot``, overwriting any existing values."""
    return with_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
