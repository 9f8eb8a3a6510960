"""Sharding by weighted rendezvous hashing.

Each (record key, shard id) pair is hashed to an exponentially distributed score whose rate is the shard's weight. The
record goes to the lowest-scoring shard, so shard sizes are proportional to their weights. Adding a shard or increasing
its weight only moves records into that shard, and removing a shard only reassigns that shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    floor,
    from_json,
    lit,
    struct,
    transform,
    xxhash64,
)

from spokehouse import files
from spokehouse.llm.corpus import unique_column_name
from spokehouse.llm.hashing import exponential_draw, uniform
from spokehouse.llm.prefix_sums import with_exclusive_prefix_sums

Shards = int | Mapping[int, float]
"""Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight."""


def assign_shard(key: Column, shards: Shards) -> Column:
    """Return the shard id for a key. Keys are hashed as strings, so integer type is irrelevant. Null is a valid key."""
    weights = _resolve_shard_weights(shards)
    # Spark parses the JSON literal once at planning time, which keeps the plan small for thousands of shards.
    shards_json = ",".join(
        f'{{"id":{shard},"weight":{weight!r}}}' for shard, weight in weights.items()
    )
    shard_array = from_json(
        lit(f"[{shards_json}]"), "array<struct<id: int, weight: double>>"
    )

    def score_shard(shard: Column) -> Column:
        score = exponential_draw(shard["weight"], key.cast("string"), shard["id"])
        return struct(score.alias("draw"), shard["id"].alias("id"))

    return array_min(transform(shard_array, score_shard))["id"]


def with_shards(df: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard, ordered by key hash.

    Rows with the same key, including null, get adjacent slots in one shard, ordered by row hash. Text has no other
    effect. Empty input returns an empty DataFrame, and existing ``shard`` and ``slot`` columns are overwritten.

    To avoid numbering a whole shard in one task, each shard is split into about sqrt(rows per shard) range buckets.
    """
    n_buckets = 1 + math.isqrt(df.count() // len(_resolve_shard_weights(shards)))
    position_name = unique_column_name(df, "position")
    row_hash_name = unique_column_name(df, "content")
    sharded = df.withColumns(
        {
            row_hash_name: xxhash64(struct("*").cast("string")),
            position_name: uniform(col(key).cast("string")),
            "shard": assign_shard(col(key), shards),
        }
    )
    order_by = [col(position_name), col(row_hash_name)]
    indexed = with_exclusive_prefix_sums(
        sharded,
        col("shard"),
        floor(order_by[0] * n_buckets),
        order_by,
        {"slot": lit(1)},
    )
    return indexed.drop(position_name, row_hash_name)


def find_moved_records(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``old_shard`` and new ``shard``."""
    sharded = df.withColumns(
        {
            "old_shard": assign_shard(col(key), old_shards),
            "shard": assign_shard(col(key), new_shards),
        }
    )
    return sharded.where(col("old_shard") != col("shard"))


def write_shards(
    df: DataFrame,
    output_dir: str,
    shards: Shards,
    key: str = "doc_id",
    rows_per_part: int = 100_000,
) -> DataFrame:
    """Write :func:`with_shards` output to a new directory as Parquet, and return ``n_records`` per written ``shard``.

    Output is partitioned as ``shard=<id>/part=<number>``, and each file holds up to ``rows_per_part`` consecutive slots
    in order. An existing ``part`` column is overwritten.
    """
    sharded = with_shards(df, shards, key).withColumn(
        "part", floor(col("slot") / rows_per_part)
    )
    ordered = sharded.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(output_dir)
    written = df.sparkSession.read.schema(sharded.schema).parquet(
        files.escape_glob(output_dir)
    )
    return written.groupBy("shard").agg(count("*").alias("n_records"))


def _resolve_shard_weights(shards: Shards) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    return {int(shard): float(weight) for shard, weight in weights.items()}
