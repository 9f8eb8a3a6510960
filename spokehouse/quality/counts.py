"""Detect implausible availability counts and fill in missing ones.

The history has one row per station and day, so per-station window partitions are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from spokehouse.functions.arrays import array_median
from spokehouse.plans.history import join_same_day_station


def capacity_mismatch(
    statement_history: DataFrame, station_history: DataFrame
) -> DataFrame:
    """Count the days per station on which bikes plus free docks are above or below that day's capacity."""
    bikes = col("bicycle_available")
    docks = col("bicycle_docks_available")
    excess = bikes.cast("bigint") + docks - col("capacitty")
    return (
        join_same_day_station(statement_history, station_history)
        .where(excess.isNotNull())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_days"),
            count_if(excess > 0).alias("n_over"),
            count_if(excess < 0).alias("n_under"),
            count_if((bikes < 0) | (docks < 0)).alias("n_negative"),
            F.max(excess).alias("max_excess"),
            F.sum(greatest(-excess, lit(0))).alias("lost_dock_days"),
        )
    )


def availability_anomalies(
    statement_history: DataFrame, threshold: float = 5, min_statements: int = 10
) -> DataFrame:
    """Return bike counts more than ``threshold`` median absolute deviations (MAD) from their station's median.

    The MAD is floored at 1. Medians are used because the outliers themselves would distort a mean. Exact medians are
    safe to compute because each station's array holds at most one count per day, regardless of table size.
    """
    bikes = col("bicycle_available")
    series = (
        statement_history.where(bikes.isNotNull())
        .groupBy("station_id")
        .agg(collect_list(struct("created_date", bikes)).alias("days"))
        .where(size("days") >= min_statements)
    )
    counts = col("days.bicycle_available").cast("array<double>")
    deviations = transform(counts, lambda count: F.abs(count - col("median_bikes")))
    score = (bikes - col("median_bikes")) / greatest("spread", lit(1.0))
    return (
        series.withColumn("median_bikes", array_median(counts))
        .withColumn("spread", array_median(deviations))
        .select("station_id", inline("days"), "median_bikes", "spread")
        .withColumn("score", score)
        .where(F.abs("score") > threshold)
    )


def fill_missing_statements(statement_history: DataFrame) -> DataFrame:
    """Build a continuous daily series per station, forward-filling counts over missing days and nulls."""
    window = Window.partitionBy("station_id").orderBy("created_date")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count_cols = ("bicycle_available", "bicycle_docks_available")
    intervals = statement_history.select(
        "station_id",
        col("created_date").alias("stated_on"),
        coalesce(
            datediff(lead("created_date").over(window), "created_date"), lit(1)
        ).alias("n_days"),
        F.max(when(isnotnull("bicycle_available"), col("created_date")))
        .over(running_window)
        .alias("counted_on"),
        *(
            last(name, ignorenulls=True).over(running_window).alias(name)
            for name in count_cols
        ),
    )
    day = date_add("stated_on", "offset")
    return intervals.withColumn(
        "offset", explode(sequence(lit(0), col("n_days") - 1))
    ).select(
        "station_id",
        day.alias("created_date"),
        (col("offset") == 0).alias("observed"),
        *count_cols,
        datediff(day, "counted_on").alias("bikes_age_days"),
    )
