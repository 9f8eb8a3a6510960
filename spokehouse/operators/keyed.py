"""Key-based deduplication, top-N selection, upserts and lookup joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Ties must be exact duplicates.

    Each task reduces its rows for a hot key to one before the shuffle.
    """
    return top_n_per_key(df, key_cols, [desc(name) for name in order_by], 1).drop(
        "place"
    )


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark also applies the row number limit on the map side, so at most ``n`` rows per task and key are
    shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def upsert_rows(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``. Rows with matching keys are replaced in full; all others are kept."""
    return (
        target.join(updates.select(*key_cols), list(key_cols), "left_anti")
        .unionByName(updates)
        .select(*target.columns)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size that has few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits the skewed partitions of ``df``. It
    skips that split if the join shares a shuffle with an aggregation on the same key. Adding a hash to the join key
    forces a separate shuffle without changing the result, and the hash also sorts faster than a string or struct.
    """
    key_hash = F.hash(*on)
    joined = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), ["_route", *on], how
    )
    return joined.drop("_route")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``, for cases where Spark's size estimate is unreliable.

    The estimate ignores explodes and is based on file size, which is tiny for highly repetitive daily snapshots.
    """
    return df.hint("merge")


def repartition_across_cores(df: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """Repartition across all cores for CPU-heavy work on small partitions, which Spark would otherwise coalesce."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *key_cols)
