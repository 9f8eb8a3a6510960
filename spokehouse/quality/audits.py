"""Audits of the stored tables: missing data, dropped rows, and reconciliation of the star schema with the history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    last,
    length,
    lit,
    sequence,
    struct,
    trim,
    when,
    zeroifnull,
)

from spokehouse.functions.times import is_in_dates
from spokehouse.operators.constraints import flag_orphans
from spokehouse.operators.keyed import lookup_join, union_all
from spokehouse.plans import star
from spokehouse.schemas import STATION_FACTS


def orphan_facts(
    facts: DataFrame, station_dim: DataFrame, city_dim: DataFrame
) -> DataFrame:
    """Return facts whose station or city is missing from its dimension."""
    flagged = flag_orphans(
        facts, "station_id", station_dim, "missing_station", may_be_hot=False
    )
    flagged = flag_orphans(flagged, "city_id", city_dim, "missing_city")
    orphans = flagged.where(col("missing_station") | col("missing_city"))
    return orphans.select(*STATION_FACTS.key, "missing_station", "missing_city")


def summarise_dropped_facts(
    statement_history: DataFrame, station_history: DataFrame, city_history: DataFrame
) -> DataFrame:
    """Count statements and bikes per day and load outcome ('loaded' or the reason they were dropped)."""
    per_city = (
        star.with_station_as_of(statement_history, station_history, city_history)
        .groupBy("created_date", "has_station", "city_id", "city_day")
        .agg(
            F.count("*").alias("n_statements"),
            F.sum("bicycle_available").alias("bikes"),
        )
    )
    by_outcome = star.with_load_outcome(per_city, city_history).groupBy(
        "created_date", "outcome"
    )
    return by_outcome.agg(
        F.sum("n_statements").alias("n_statements"), F.sum("bikes").alias("bikes")
    )


def reconcile_star(
    statement_history: DataFrame,
    station_history: DataFrame,
    city_history: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Return facts that are 'missing', 'extra' or 'changed' relative to the history, for dates in all four tables."""
    tables = (statement_history, station_history, city_history, facts)
    day_counts = (
        union_all(table.select("created_date").distinct() for table in tables)
        .groupBy("created_date")
        .count()
    )
    # Safe to collect: there is at most one row per calendar day.
    shared_days = [
        row.created_date
        for row in day_counts.where(col("count") == len(tables)).collect()
    ]
    statements, stations, cities, stored = (
        table.where(is_in_dates("created_date", shared_days)) for table in tables
    )

    city_ids = cities.select(col("id").alias("city_id"), "created_date")
    expected = lookup_join(
        star.same_day_facts(statements, stations),
        city_ids,
        ["city_id", "created_date"],
        "left_semi",
    )

    def select_measures(df: DataFrame, side: str) -> DataFrame:
        measures = struct(
            col("bicycle_available").alias("bikes"),
            col("bicycle_docks_available").alias("docks"),
        )
        return df.select(*STATION_FACTS.key, measures.alias(side))

    difference = (
        when(isnull("stored"), "missing")
        .when(isnull("expected"), "extra")
        .otherwise("changed")
    )
    return (
        select_measures(stored, "stored")
        .join(select_measures(expected, "expected"), list(STATION_FACTS.key), "full")
        .where(~col("stored").eqNullSafe(col("expected")))
        .select(
            *STATION_FACTS.key,
            difference.alias("difference"),
            *(
                col(side)[n].alias(f"{side}_{n}")
                for side in ("stored", "expected")
                for n in ("bikes", "docks")
            ),
        )
    )


def snapshot_calendar(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each table's snapshot as 'missing', 'short' or 'ok' for every day in the combined date range.

    A snapshot is 'short' if it has less than 80% of the previous snapshot's row count. The first aggregation reduces
    the data to one row per table and day, regardless of table size.
    """
    dates = union_all(
        table.select(lit(name).alias("table_name"), "created_date")
        for name, table in tables.items()
    )
    row_counts = dates.groupBy(
        "table_name", col("created_date").alias("snapshot_date")
    ).count()
    date_spine = (
        row_counts.agg(
            sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias("span")
        )
        .select(explode("span").alias("snapshot_date"))
        .withColumn("table_name", explode(lit(list(tables))))
    )
    window = Window.partitionBy("table_name").orderBy("snapshot_date")
    previous_rows = last("count", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_date = F.max(when(isnotnull("count"), col("snapshot_date"))).over(
        Window.partitionBy("table_name")
    )
    state = (
        when(isnull("count"), "missing")
        .when(col("count") * 5 < previous_rows * 4, "short")
        .otherwise("ok")
    )
    return date_spine.join(row_counts, ["table_name", "snapshot_date"], "left").select(
        "table_name",
        "snapshot_date",
        zeroifnull("count").alias("n_rows"),
        previous_rows.alias("previous_rows"),
        state.alias("state"),
        latest_date.eqNullSafe(col("snapshot_date")).alias("is_newest"),
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null and blank counts, exact cardinality, maximum length and most frequent value.

    A single scan computes value counts for all columns, and every metric is derived from those counts.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    value_counts = (
        df.unpivot([], string_cols, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count rows ensure every column appears in the profile, even for an empty table.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(string_cols)), lit(None), lit(0)
    )
    value, count = col("value"), col("count")
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), count)).alias("n_null"),
            F.sum(when(trim(value) == "", count).otherwise(0)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            F.min(when(value.isNotNull(), struct(-count, value)))["value"].alias(
                "top_value"
            ),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )
