"""Data skew handling: separate hot keys from regular keys so that each can use a suitable plan.

A regular key is cheapest to process with one shuffle and one window. For a hot key that would create a straggler
task, so its rows must be pre-aggregated and split into slices, at the cost of extra shuffles. Both plans give the
same result, so the classification only affects performance. Regular keys are repartitioned according to their total
row count, so that many small keys do not overload a task either.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, spark_partition_id, xxhash64

from spokehouse.scratch import materialize

HOT_KEY_ROWS = "spark.spokehouse.hotKeyRows"
"""Session config key for the row count above which a key is considered hot."""

TASK_ROWS = "spark.spokehouse.taskRows"
"""Session config key for the maximum average number of rows per task in :func:`repartition_by_row_count`."""

_DEFAULT_HOT_KEY_ROWS = "50000"
_DEFAULT_TASK_ROWS = "250000"
_SAMPLED_ROWS_AT_LIMIT = 50
_MAX_LISTED_KEYS = 1000


@dataclass(frozen=True)
class KeySplit:
    """All rows for a subset of keys, flagged as hot or regular."""

    rows: DataFrame
    is_hot: bool


def split_hot_keys(df: DataFrame, key: Sequence[str]) -> list[KeySplit]:
    """Split a DataFrame into regular-key rows and, if there are any, hot-key rows.

    Row counts per key are estimated by sampling the key columns in a separate job. If there are too many hot keys to
    list, all rows are treated as hot. Regular keys are repartitioned with :func:`repartition_by_row_count`.
    """
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS, _DEFAULT_HOT_KEY_ROWS))
    fraction = _SAMPLED_ROWS_AT_LIMIT / max(threshold, _SAMPLED_ROWS_AT_LIMIT)
    key_hash = xxhash64(*key)
    sample_rollup = (
        df.select(*key)
        .sample(fraction, seed=0)
        .select(key_hash.alias("fingerprint"))
        .rollup("fingerprint")
    )
    # The grand total row has a null fingerprint and sorts first. It is absent if the sample is empty.
    key_counts = sample_rollup.count().where(
        isnull("fingerprint") | (col("count") > threshold * fraction)
    )
    hot_keys = dict(key_counts.orderBy("fingerprint").take(_MAX_LISTED_KEYS + 2))
    n_sampled = hot_keys.pop(None, 0)
    n_regular = (n_sampled - sum(hot_keys.values())) / fraction
    if not hot_keys:
        return [KeySplit(repartition_by_row_count(df, key, n_regular), is_hot=False)]
    if len(hot_keys) > _MAX_LISTED_KEYS:
        return [KeySplit(df, is_hot=True)]
    is_hot = key_hash.isin(list(hot_keys))
    regular_rows = repartition_by_row_count(df.where(~is_hot), key, n_regular)
    return [
        KeySplit(regular_rows, is_hot=False),
        KeySplit(df.where(is_hot), is_hot=True),
    ]


def repartition_by_row_count(
    df: DataFrame, key: Sequence[str], n_rows: float
) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the estimated ``n_rows`` to keep task size bounded.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count, but sorts and
    aggregations need memory per row. Downstream sorts and aggregations on the same key reuse this shuffle. Input that
    fits in one task is returned unchanged.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(n_rows / int(spark.conf.get(TASK_ROWS, _DEFAULT_TASK_ROWS)))
    return (
        df.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *key)
        if n_tasks > 1
        else df
    )


def with_range_slices(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``_slice``, a partition id that splits each key's rows into similarly sized ranges of ``order``."""
    # Range boundaries are sampled, so materialize the result to keep the slices stable across reads.
    return materialize(
        df.repartitionByRange(*key, *order).withColumn("_slice", spark_partition_id())
    )
