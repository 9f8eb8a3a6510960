"""Intraday analytics on the records polled between daily snapshots.

A *reading* is a station's last record in one poll. All functions take normalised station records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    hour,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from spokehouse.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    hour_start,
    hours,
    is_weekend,
    second_of_day,
)
from spokehouse.operators.timelines import Timelines


def build_reading_timelines(records: DataFrame, *value_cols: str) -> Timelines:
    """Build per-station timelines of ``value_cols``, deduplicated to the last record in each poll.

    The count columns are renamed to ``bikes``, ``docks`` and ``capacity``; use those names in ``value_cols``.
    """
    column_aliases = {
        "bicycle_available": "bikes",
        "bicycle_docks_available": "docks",
        "capacitty": "capacity",
    }
    valid_records = records.where(isnotnull("station_id")).withColumnsRenamed(
        column_aliases
    )
    projected = valid_records.select(
        "station_id", "fetched_at", "record_id", *value_cols
    )
    return Timelines.of(projected, key=["station_id"], order=["fetched_at"]).last_by(
        "record_id"
    )


def build_bike_count_timelines(records: DataFrame, *value_cols: str) -> Timelines:
    """Build timelines of the readings with a non-null, non-negative ``bikes`` count."""
    return build_reading_timelines(records, "bikes", *value_cols).where(
        col("bikes") >= 0
    )


def has_plausible_occupancy() -> Column:
    """Check that capacity is positive and the bike count is between 0 and capacity, inclusive."""
    return (col("capacity") > 0) & col("bikes").between(0, col("capacity"))


def hourly_occupancy_profile(records: DataFrame) -> DataFrame:
    """Compute each station's occupancy by hour of day, separately for weekdays and weekends."""
    return (
        build_reading_timelines(records, "bikes", "capacity")
        .where(has_plausible_occupancy())
        .rows()
        .groupBy(
            "station_id",
            is_weekend("fetched_at").alias("is_weekend"),
            hour("fetched_at").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("n_readings"),
            avg("bikes").alias("avg_bikes"),
            (F.sum("bikes") / F.sum("capacity")).alias("occupancy"),
        )
    )


def empty_full_episodes(records: DataFrame) -> DataFrame:
    """Find runs of readings in which a station was 'empty' (no bikes), 'full' (no free docks) or 'out' (both zero)."""
    is_empty = col("bikes") == 0
    is_full = col("docks") == 0
    state = (
        when(is_empty & is_full, "out")
        .when(is_empty, "empty")
        .when(is_full, "full")
        .otherwise("normal")
    )
    valid_readings = build_reading_timelines(records, "bikes", "docks").where(
        isnotnull("bikes") & isnotnull("docks")
    )
    episodes = valid_readings.runs(state)
    return episodes.where(col("state") != "normal").select(
        "station_id",
        col("head")[0]["fetched_at"].alias("started_at"),
        "state",
        "ended_at",
        col("n_rows").alias("n_readings"),
    )


def station_flows(records: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Estimate daily pick-ups and drop-offs from bike deltas between consecutive readings within ``max_gap_hours``."""
    intervals = (
        build_bike_count_timelines(records)
        .with_adjacent("bikes", max_hours=max_gap_hours)
        .where(isnotnull("next"))
        .rows()
    )
    bike_delta = col("next.bikes") - col("bikes")
    return intervals.groupBy(
        "station_id", day_of("next.fetched_at").alias("flow_date")
    ).agg(
        count("*").alias("n_steps"),
        F.sum(greatest(-bike_delta, lit(0))).alias("pickups"),
        F.sum(greatest(bike_delta, lit(0))).alias("dropoffs"),
    )


def time_weighted_availability(
    records: DataFrame, max_hold_hours: int = 2
) -> DataFrame:
    """Compute each station's daily time-weighted availability.

    Each reading is weighted by the seconds until the next one, capped at ``max_hold_hours``.
    """
    readings = (
        build_bike_count_timelines(records)
        .with_adjacent(max_hours=max_hold_hours)
        .rows()
    )
    valid_until = coalesce("next.fetched_at", col("fetched_at") + hours(max_hold_hours))
    # Start and end are seconds since the start of the reading's day. Intervals that cross midnight are split in two.
    intervals = readings.select(
        "station_id",
        "bikes",
        day_of("fetched_at").alias("day"),
        second_of_day("fetched_at").alias("start"),
        (
            datediff(day_of(valid_until), day_of("fetched_at")) * SECONDS_PER_DAY
            + second_of_day(valid_until)
        ).alias("end"),
    )
    same_day_seconds = least("end", lit(SECONDS_PER_DAY)) - col("start")
    day_segments = array(
        struct(col("day").alias("service_date"), same_day_seconds.alias("seconds")),
        struct(
            date_add("day", 1).alias("service_date"),
            (col("end") - SECONDS_PER_DAY).alias("seconds"),
        ),
    )
    seconds = col("seconds").cast("bigint")
    return (
        intervals.select("station_id", "bikes", inline(day_segments))
        .where(seconds > 0)
        .groupBy("station_id", "service_date")
        .agg(
            F.sum(seconds).alias("covered_seconds"),
            F.sum(when(col("bikes") == 0, seconds).otherwise(0)).alias("empty_seconds"),
            (F.sum(seconds * col("bikes")) / F.sum(seconds)).alias("avg_bikes"),
        )
    )


def city_bikes_as_of(records: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """Total bikes and free docks per city as of each full hour, using each station's latest non-stale reading.

    Each reading is exploded into the few hours at which it is the latest, which avoids a range join. ``records`` must
    have city codes.
    """
    timelines = build_reading_timelines(records, "city_code", "bikes", "docks")
    readings = (
        timelines.with_adjacent(max_hours=max_age_hours)
        .rows()
        .where(isnotnull("city_code"))
    )
    valid_until = coalesce("next.fetched_at", col("fetched_at") + hours(max_age_hours))
    candidate_hours = array(
        *(col("hour") + hours(offset) for offset in range(max_age_hours + 1))
    )
    return (
        readings.withColumn("hour", hour_start("fetched_at"))
        .withColumn("as_of", explode(candidate_hours))
        .where((col("as_of") >= col("fetched_at")) & (col("as_of") < valid_until))
        .groupBy("city_code", "as_of")
        .agg(
            count("*").alias("n_stations"),
            F.sum("bikes").alias("bikes"),
            F.sum("docks").alias("free_docks"),
        )
    )
