"""Daily snapshot operators. A snapshot is all rows of a table with the same ``created_date``.

DataFrames with one row per day grow with the date range, not the data volume, so they are safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    broadcast,
    col,
    collect_list,
    date_add,
    get,
    inline,
    sort_array,
    struct,
    transform,
)


def latest_snapshot_date(df: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery, which is null for an empty table."""
    return df.agg(F.max("created_date")).scalar()


def newest_snapshot(df: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Filter ``df`` to the latest snapshot date in ``of``, which defaults to ``df`` itself.

    A single date applies to the whole table. Taking the latest row per id would reintroduce removed stations.
    """
    return df.where(
        col("created_date") == latest_snapshot_date(df if of is None else of)
    )


def snapshot_days(df: DataFrame) -> DataFrame:
    """Return one row per snapshot with ``created_date``, ``snapshot_number``, ``previous_date`` and ``next_date``."""
    calendar = (
        df.select("created_date")
        .distinct()
        .agg(sort_array(collect_list("created_date")).alias("days"))
    )
    days = col("days")
    snapshot_structs = transform(
        days,
        lambda day, index: struct(
            day.alias("created_date"),
            index.alias("snapshot_number"),
            get(days, index - 1).alias("previous_date"),
            get(days, index + 1).alias("next_date"),
        ),
    )
    return calendar.select(inline(snapshot_structs))


def with_snapshot_as_of(df: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add one column per keyword, with that table's latest snapshot date on or before the row's ``created_date``."""
    calendar = df.select("created_date").distinct()
    for col_name, table in tables.items():
        snapshot_dates = (
            table.select("created_date")
            .distinct()
            .agg(collect_list("created_date"))
            .scalar()
        )
        # Sort the following day into the snapshot dates; the element before it is the as-of date.
        next_day = date_add("created_date", 1)
        sorted_dates = sort_array(array_append(snapshot_dates, next_day))
        calendar = calendar.withColumn(
            col_name,
            get(sorted_dates, array_position(sorted_dates, next_day).cast("int") - 2),
        )
    return df.join(broadcast(calendar), "created_date")
