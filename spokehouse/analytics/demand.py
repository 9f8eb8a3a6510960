"""Rider demand and truck rebalancing analytics: unmet demand, dock sizing, rush hours and service levels.

Feeds publish inventory levels rather than trips, so all results are estimates. Inputs are normalised station records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from spokehouse.analytics.intraday import (
    build_bike_count_timelines,
    has_plausible_occupancy,
    build_reading_timelines,
)
from spokehouse.functions.text import is_valid_city_code
from spokehouse.functions.times import day_of, is_weekend, seconds_between


def truck_visits(
    records: DataFrame,
    min_bikes: int = 8,
    min_share: float = 0.6,
    max_gap_hours: int = 2,
) -> DataFrame:
    """Detect bike count jumps too large to be caused by riders, and label each a 'delivery' or a 'collection'.

    A jump is a change between consecutive readings of at least ``min_bikes`` and at least ``min_share`` of capacity.
    A spike that reverts at the next reading is treated as a feed glitch, and neither change counts as a visit.
    """
    valid_readings = build_reading_timelines(records, "bikes", "capacity").where(
        has_plausible_occupancy()
    )
    adjacent_readings = valid_readings.with_adjacent(
        "bikes", max_hours=max_gap_hours, look_back=True
    )
    bike_delta = col("bikes") - col("previous.bikes")
    is_jump = F.abs(bike_delta) >= greatest(lit(min_bikes), col("capacity") * min_share)
    is_spike = (is_jump & (col("next.bikes") == col("previous.bikes"))).eqNullSafe(True)
    cleaned_readings = adjacent_readings.where(~is_spike).with_adjacent(
        "bikes", max_hours=max_gap_hours, look_back=True
    )
    return (
        cleaned_readings.where(is_jump)
        .rows()
        .select(
            "station_id",
            col("fetched_at").alias("noticed_at"),
            when(bike_delta > 0, "delivery").otherwise("collection").alias("kind"),
            col("previous.bikes").alias("bikes_before"),
            col("bikes").alias("bikes_after"),
            "capacity",
        )
    )


def lost_pickups(records: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Estimate the pick-ups lost for each station and day with a stock-out.

    Pick-up rates are computed per station, hour and day type (weekday or weekend) from the intervals between readings
    that start with bikes available, then applied to the intervals that start and end empty. ``unrated_seconds`` is the
    empty time in hours when the station never had a bike; it has no rate and is excluded from the estimate.
    """
    intervals = (
        build_bike_count_timelines(records)
        .with_adjacent("bikes", max_hours=max_gap_hours)
        .where(isnotnull("next"))
        .rows()
    )
    bikes_before = col("bikes")
    bikes_after = col("next.bikes")
    seconds = seconds_between("fetched_at", "next.fetched_at")
    hourly = intervals.groupBy(
        "station_id",
        day_of("fetched_at").alias("service_date"),
        hour("fetched_at").alias("hour"),
    )
    rate_window = Window.partitionBy("station_id", is_weekend("service_date"), "hour")
    return (
        hourly.agg(
            F.sum(greatest(bikes_before - bikes_after, lit(0))).alias("pickups"),
            F.sum(when(bikes_before > 0, seconds).otherwise(0)).alias(
                "stocked_seconds"
            ),
            F.sum(
                when((bikes_before == 0) & (bikes_after == 0), seconds).otherwise(0)
            ).alias("empty_seconds"),
        )
        .withColumn(
            "rate",
            try_divide(
                F.sum("pickups").over(rate_window),
                F.sum("stocked_seconds").over(rate_window),
            ),
        )
        .groupBy("station_id", "service_date")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("empty_seconds").alias("empty_seconds"),
            F.sum(when(isnull("rate"), col("empty_seconds")).otherwise(0)).alias(
                "unrated_seconds"
            ),
            F.sum(zeroifnull("rate") * col("empty_seconds")).alias("lost_pickups"),
        )
        .where(col("empty_seconds") > 0)
    )


def dock_sizing(records: DataFrame) -> DataFrame:
    """Recommend whether to resize or rebalance each station, based on its daily occupancy.

    The first matching rule applies: 'enlarge' if it ran both empty and full on at least a quarter of its days, which
    no starting inventory can prevent; 'rebalance' if it ran empty or full on at least half of them; 'shrink' if its
    bike count never exceeded half its capacity; otherwise 'keep'.
    """
    valid_readings = (
        build_reading_timelines(records, "bikes", "docks", "capacity")
        .where(has_plausible_occupancy())
        .rows()
    )
    daily_stats = valid_readings.groupBy(
        "station_id", day_of("fetched_at").alias("day")
    ).agg(
        F.max("bikes").alias("most_bikes"),
        (F.max("bikes") - F.min("bikes")).alias("swing"),
        (F.min("bikes") == 0).alias("ran_empty"),
        bool_or(col("docks").eqNullSafe(0)).alias("ran_full"),
        max_by("capacity", "fetched_at").alias("capacity"),
    )
    recommendation = (
        when(col("days_empty_and_full") * 4 >= col("n_days"), "enlarge")
        .when(col("days_empty_or_full") * 2 >= col("n_days"), "rebalance")
        .when(col("most_bikes") <= col("capacity") / 2, "shrink")
        .otherwise("keep")
    )
    station_stats = daily_stats.groupBy("station_id").agg(
        max_by("capacity", "day").alias("capacity"),
        count("*").alias("n_days"),
        count_if(col("ran_empty") | col("ran_full")).alias("days_empty_or_full"),
        count_if(col("ran_empty") & col("ran_full")).alias("days_empty_and_full"),
        F.max("most_bikes").alias("most_bikes"),
        avg("swing").alias("avg_daily_swing"),
    )
    return station_stats.withColumn("advice", recommendation)


def city_rush_hours(records: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Estimate daily pick-ups per city, with the peak hour (earliest on ties) and its share of the total.

    A decrease in bikes is attributed to the hour and city of the later reading. ``records`` must have city codes.
    """
    intervals = (
        build_bike_count_timelines(records, "city_code")
        .with_adjacent("bikes", max_hours=max_gap_hours, look_back=True)
        .rows()
    )
    bike_decrease = col("previous.bikes") - col("bikes")
    peak = F.max(struct("pickups", (-col("hour")).alias("earliness")))
    return (
        intervals.where((bike_decrease > 0) & is_valid_city_code("city_code"))
        .groupBy(
            "city_code",
            day_of("fetched_at").alias("service_date"),
            hour("fetched_at").alias("hour"),
        )
        .agg(F.sum(bike_decrease).alias("pickups"))
        .groupBy("city_code", "service_date")
        .agg(F.sum("pickups").alias("total"), peak.alias("peak"))
        .select(
            "city_code",
            "service_date",
            col("total").alias("pickups"),
            (-col("peak.earliness")).alias("peak_hour"),
            (col("peak.pickups") / col("total")).alias("peak_share"),
        )
    )


def city_service_levels(records: DataFrame, target: float = 0.9) -> DataFrame:
    """Compute the share of readings with both a bike and a dock available, per city and day.

    ``stations_below_target`` counts the stations whose own share is below ``target``, since a good city-wide figure
    can mask them. ``records`` must have city codes.
    """
    valid_readings = build_bike_count_timelines(records, "docks", "city_code").where(
        (col("docks") >= 0) & is_valid_city_code("city_code")
    )
    has_bike_and_dock = (col("bikes") > 0) & (col("docks") > 0)
    return (
        valid_readings.rows()
        .groupBy("station_id", "city_code", day_of("fetched_at").alias("service_date"))
        .agg(count("*").alias("n"), count_if(has_bike_and_dock).alias("n_served"))
        .groupBy("city_code", "service_date")
        .agg(
            count("*").alias("n_stations"),
            F.sum("n").alias("n_readings"),
            (F.sum("n_served") / F.sum("n")).alias("service_level"),
            count_if(col("n_served") / col("n") < target).alias(
                "stations_below_target"
            ),
        )
    )
