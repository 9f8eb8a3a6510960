"""Running totals, maxima and ranks over groups of any size.

A regular group is a single window partition. A skewed group is range-partitioned by sort order into numbered *slices*.
Each slice is scanned independently, so the group-level window processes only one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from spokehouse.operators.keyed import union_all
from spokehouse.operators.skew import KeySplit, with_range_slices, split_hot_keys

Order = Sequence[Column | str]


def with_preceding_sum(
    df: DataFrame, key_cols: Sequence[str], order_by: Order, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``value`` per group, from 0. ``order_by`` must be unique."""
    scanned = _prefix_scan(df, key_cols, order_by, F.sum, value)
    return scanned.withColumn(
        name, zeroifnull("_inside") + zeroifnull("_carried")
    ).drop("_inside", "_carried")


def with_rank(
    df: DataFrame, key_cols: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Add column ``name`` with each row's 1-based rank within its group. ``order_by`` must be unique."""
    return with_preceding_sum(df, key_cols, order_by, lit(1), name).withColumn(
        name, col(name) + 1
    )


def with_preceding_max(
    df: DataFrame, key_cols: Sequence[str], order_by: Order, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over the group's preceding rows, or null for the first row.

    Rows that tie on ``order_by`` must be exact duplicates. All are kept, and each is treated as preceding the next.
    """
    scanned = _prefix_scan(df, key_cols, order_by, F.max, value)
    return scanned.withColumn(name, greatest("_inside", "_carried")).drop(
        "_inside", "_carried"
    )


def _prefix_scan(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Order,
    agg_fn: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Aggregate preceding rows in the same slice as ``_inside``, and all preceding slices as ``_carried``."""
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)

    def agg_preceding(*slice_cols: str) -> Column:
        return agg_fn(value).over(
            preceding.partitionBy(*key_cols, *slice_cols).orderBy(*order_by)
        )

    def scan_split(split: KeySplit) -> DataFrame:
        if not split.is_hot:
            return split.rows.withColumns(
                {"_inside": agg_preceding(), "_carried": lit(None)}
            )
        sliced = with_range_slices(split.rows, key_cols, order_by)
        slice_prefixes = (
            sliced.groupBy(*key_cols, "_slice")
            .agg(agg_fn(value).alias("_carried"))
            .withColumn(
                "_carried",
                agg_fn(col("_carried")).over(
                    preceding.partitionBy(*key_cols).orderBy("_slice")
                ),
            )
        )
        return (
            sliced.withColumn("_inside", agg_preceding("_slice"))
            .join(slice_prefixes, [*key_cols, "_slice"], "left")
            .drop("_slice")
        )

    scanned = union_all(map(scan_split, split_hot_keys(df, key_cols)))
    return scanned.select(*df.columns, "_inside", "_carried")
