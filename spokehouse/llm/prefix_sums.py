"""Prefix sums over arbitrarily large groups, for sort orders that an expression can split into even range buckets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull

from spokehouse.llm.corpus import unique_column_name


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_key: Column,
    bucket_id: Column,
    order_by: Sequence[Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the sum of each of ``values`` over the preceding rows in the group. Null group keys form their own group.

    ``bucket_id`` must be non-decreasing in ``order_by`` order. Each bucket is sorted and summed independently, so the
    group-level window only processes one total per bucket. Rows are shuffled once, with no range boundary sampling.
    """
    key_name = unique_column_name(df, "cell")
    offsets_name = unique_column_name(df, "carried")
    bucket_key = col(key_name)
    offsets = col(offsets_name)
    df = df.withColumn(
        key_name, struct(bucket_id.alias("slice"), group_key.alias("group"))
    )

    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_buckets = preceding.partitionBy(bucket_key["group"]).orderBy(
        bucket_key["slice"]
    )
    preceding_rows = preceding.partitionBy(bucket_key).orderBy(*order_by)

    bucket_totals = df.groupBy(bucket_key).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets_expr = struct(
        bucket_key,
        *(F.sum(name).over(preceding_buckets).alias(name) for name in values),
    )
    prefix_sums = {
        name: zeroifnull(offsets[name]) + zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in values.items()
    }
    joined = df.join(
        bucket_totals.select(offsets_expr.alias(offsets_name)),
        bucket_key == offsets[key_name],
        "left",
    )
    return joined.withColumns(prefix_sums).drop(key_name, offsets_name)
