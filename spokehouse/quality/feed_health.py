"""Feed health checks: outages, partial polls, schema drift, late-arriving records and frozen counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
)

from spokehouse.analytics.intraday import (
    build_bike_count_timelines,
    build_reading_timelines,
)
from spokehouse.functions import json_values
from spokehouse.functions.text import network_prefix
from spokehouse.functions.times import hours, seconds_between, parse_utc_timestamp
from spokehouse.operators.running import with_preceding_max, with_preceding_sum
from spokehouse.operators.timelines import Timelines
from spokehouse.scratch import materialize
from spokehouse.sources.responses import validate_responses, is_accepted, with_verdict


def feed_outages(responses: DataFrame) -> DataFrame:
    """Return each run of consecutive failed responses per feed and zone, with its recovery time."""
    validated = materialize(validate_responses(responses))
    runs = Timelines.of(
        validated, key=["feed", "zone_id"], order=["fetched_at", "response_id"]
    ).runs(is_accepted())
    first_response = col("head")[0]
    return runs.where(~col("state")).select(
        first_response["response_id"].alias("first_response_id"),
        "feed",
        "zone_id",
        first_response["fetched_at"].alias("started_at"),
        col("n_rows").alias("n_failures"),
        col("ended_at").alias("recovered_at"),
    )


def poll_coverage(records: DataFrame) -> DataFrame:
    """Compute each poll's coverage of its network's stations, to detect partial polls that pass all other checks.

    A station is expected in every poll between its first and last appearance. The expected count is a running total
    of first and last appearances, which avoids joining stations to polls.
    """
    readings = build_reading_timelines(records).with_adjacent(look_back=True).rows()
    polls = readings.groupBy(
        network_prefix("station_id").alias("network"), "fetched_at"
    ).agg(
        count("*").alias("n_listed"),
        count_if(isnull("previous")).alias("n_first_seen"),
        count_if(isnull("next")).alias("n_last_seen"),
    )
    net_change = col("n_first_seen") - col("n_last_seen")
    return (
        with_preceding_sum(
            materialize(polls), ["network"], ["fetched_at"], net_change, "n_expected"
        )
        .withColumn("n_expected", col("n_expected") + col("n_first_seen"))
        .withColumn("coverage", col("n_listed") / col("n_expected"))
    )


def report_freshness(records: DataFrame) -> DataFrame:
    """Count records per feed and day, bucketed by report age at fetch time.

    The ``age_band`` is 'unreadable', 'future', 'within_15_minutes', 'within_3_hours', 'within_a_day' or 'older'.
    """
    age = col("fetched_at") - col("reported_at")
    age_band = (
        when(age.isNull(), "unreadable")
        .when(age < hours(0), "future")
        .when(age <= make_dt_interval(mins=lit(15)), "within_15_minutes")
        .when(age <= hours(3), "within_3_hours")
        .when(age <= hours(24), "within_a_day")
        .otherwise("older")
    )
    return (
        records.withColumn("reported_at", parse_utc_timestamp(col("report_time")))
        .select(
            "feed",
            "record_id",
            col("created_date").alias("poll_date"),
            age_band.alias("age_band"),
        )
        .groupBy("feed", "poll_date", "age_band")
        .agg(count_distinct("record_id").alias("n_records"))
        .withColumn(
            "share",
            col("n_records")
            / F.sum("n_records").over(Window.partitionBy("feed", "poll_date")),
        )
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Return the top-level fields and JSON types observed per feed and day, with the date each was first seen.

    A feed has only a few distinct record shapes. Only those are shuffled and parsed into fields, never the bodies.
    """
    shapes = with_verdict(responses).where(is_accepted())
    shapes = shapes.withColumn(
        "shape", explode(json_values.element_shapes(col("body")))
    )
    delivery_counts = responses.groupBy("response_id").agg(
        count("*").alias("n_deliveries")
    )
    return (
        shapes.groupBy("response_id", "feed", "run_date", "shape")
        .agg(count("*").alias("n_delivered"))
        .join(delivery_counts, "response_id")
        .groupBy("feed", "run_date", "shape")
        .agg(F.sum(expr("n_delivered div n_deliveries")).alias("n_records"))
        .select(
            "feed",
            "run_date",
            inline(json_values.field_types(col("shape"))),
            "n_records",
        )
        .groupBy("feed", "run_date", "field_name", "json_type")
        .agg(F.sum("n_records").alias("n_records"))
        .withColumn(
            "first_seen",
            F.min("run_date").over(
                Window.partitionBy("feed", "field_name", "json_type")
            ),
        )
    )


def late_readings(records: DataFrame) -> DataFrame:
    """Return records that arrived after a newer poll of the same station, with their lateness in seconds."""
    arrivals = records.where(isnotnull("station_id")).select(
        "station_id", "record_id", "fetched_at"
    )
    with_prior_max = with_preceding_max(
        arrivals, ["station_id"], ["record_id"], col("fetched_at"), "newest_before"
    )
    late_records = with_prior_max.where(
        col("newest_before") > col("fetched_at")
    ).distinct()
    return late_records.withColumn(
        "late_seconds", seconds_between("fetched_at", "newest_before")
    )


def frozen_counters(
    records: DataFrame, min_hours: int = 12, min_readings: int = 6
) -> DataFrame:
    """Find long periods in which a station's bike and free dock counts never changed, regardless of report times.

    Frozen counts look valid in any single daily snapshot. ``thawed_at`` is the time of the next change, if any.
    """
    runs = build_bike_count_timelines(records, "docks").runs(struct("bikes", "docks"))
    started_at = col("head")[0]["fetched_at"]
    is_frozen = (col("last_at") >= started_at + hours(min_hours)) & (
        col("n_rows") >= min_readings
    )
    return runs.where(is_frozen).select(
        "station_id",
        started_at.alias("frozen_since"),
        col("last_at").alias("frozen_until"),
        col("ended_at").alias("thawed_at"),
        col("n_rows").alias("n_readings"),
        "state.*",
    )


def stale_stations(statement_history: DataFrame, min_age_days: int = 2) -> DataFrame:
    """Summarise stale reports that a feed kept resending. ``n_bike_values`` is 1 for a frozen counter."""
    age = datediff("created_date", "last_statement_date")
    return (
        statement_history.where(age >= min_age_days)
        .groupBy("station_id", "last_statement_date")
        .agg(
            F.min("created_date").alias("first_stale"),
            F.max("created_date").alias("last_stale"),
            count("*").alias("n_statements"),
            F.max(age).alias("max_age_days"),
            count_distinct("bicycle_available").alias("n_bike_values"),
        )
    )
