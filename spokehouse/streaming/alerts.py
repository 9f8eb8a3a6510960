"""Alerts on intervals in a station's timeline. A late-arriving record can create, shift or cancel an alert."""

from __future__ import annotations

import datetime as dt
from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, get, isnotnull, lit, when

from spokehouse.functions.times import day_of, hours
from spokehouse.operators.constraints import TablePartition
from spokehouse.operators.keyed import lookup_join, union_all
from spokehouse.operators.timelines import Timelines
from spokehouse.schemas import TableSpec
from spokehouse.scratch import cached
from spokehouse.sources.tables import Database
from spokehouse.streaming.job import SHARDS, StreamJob

RAISED = "raised"
WATCHED = "watched"
WITHDRAWN = "withdrawn"
OPEN_END_DATE = dt.date(9999, 12, 31)
_STATION_SHARDING = {"bucket_column": "station_id", "shards": SHARDS, "bucketed": False}


def _timeline_table_spec(name: str, **value_cols: str) -> TableSpec:
    columns = {
        "station_id": "string",
        "fetched_at": "timestamp_ntz",
        "record_id": "bigint",
        **value_cols,
        "day": "date",
    }
    return TableSpec(
        name,
        columns,
        key=("station_id", "record_id", "day"),
        day_column="day",
        **_STATION_SHARDING,
    )


def _interval_table_spec(name: str, start: str, **value_cols: str) -> TableSpec:
    columns = {
        "station_id": "string",
        start: "timestamp_ntz",
        **value_cols,
        "status": "string",
        "closed_on": "date",
    }
    return TableSpec(
        name,
        columns,
        key=("station_id", start, "closed_on"),
        day_column="closed_on",
        **_STATION_SHARDING,
    )


class _TimelineAlerts(StreamJob):
    """Incrementally maintains an interval table from an append-only record log that may contain duplicates.

    Intervals are partitioned by end date. A micro-batch can only change intervals of its own stations that end on or
    after each station's earliest date in the batch, so only those are recomputed. Intervals that start before that
    date carry the state of all older readings; for this purpose the table also stores 'watched' intervals, which are
    not alerts. A late-arriving record therefore costs a scan of its shard and a sort of its station's readings.

    An interval that no longer exists in its date partition is kept as a 'withdrawn' tombstone until that partition is
    next recomputed.
    """

    cache_batches = False
    timeline_spec: TableSpec
    stretch_spec: TableSpec

    def __init__(self, database: Database):
        super().__init__(database)
        self.timeline = database.table(self.timeline_spec)
        self.stretches = database.table(self.stretch_spec)

    @abstractmethod
    def _detect(self, readings: Timelines) -> DataFrame:
        """Detect intervals in the readings and return them with ``is_alert`` and ``ended_at`` columns."""

    @abstractmethod
    def _opening_readings(self, intervals_df: DataFrame) -> DataFrame:
        """Reconstruct the initial readings needed to detect stored intervals again, keeping the ``since`` column."""

    def prepare(self, records_df: DataFrame) -> DataFrame:
        valid_df = records_df.dropna(subset="station_id").withColumnRenamed(
            "bicycle_available", "bikes"
        )
        return valid_df.withColumn("day", day_of("fetched_at")).select(
            *self.timeline_spec.columns
        )

    def apply(self, batch_df: DataFrame) -> None:
        batch = self.timeline.checked(batch_df, allow_repeats=True)
        if not batch.n_rows:
            return
        self.timeline.log(batch)
        min_day_by_shard = {
            partition.shard: partition.day
            for partition in sorted(batch.sizes, reverse=True)
        }

        def is_affected(partition: TablePartition) -> bool:
            return (
                partition.shard in min_day_by_shard
                and partition.day >= min_day_by_shard[partition.shard]
            )

        with cached(
            batch.rows.groupBy("station_id").agg(F.min("day").alias("since"))
        ) as stations_df:
            existing_df = self.stretches.read_cells(is_affected).where(
                col("status") != WITHDRAWN
            )
            timeline_df = lookup_join(
                self.timeline.read_cells(is_affected),
                stations_df,
                ["station_id"],
                "inner",
            )
            self._recompute(
                lookup_join(existing_df, stations_df, ["station_id"]), timeline_df
            )

    def _recompute(self, existing_df: DataFrame, timeline_df: DataFrame) -> None:
        """Recompute intervals in the affected partitions from each station's ``since`` date onward, if it has one."""
        since = col("since")
        columns = self.stretch_spec.columns
        is_stale = (col("closed_on") >= since).eqNullSafe(True)
        stale_df = existing_df.where(is_stale)
        seed_df = self._opening_readings(stale_df).where(day_of("fetched_at") < since)
        recent_df = timeline_df.where(col("day") >= since).drop("day")
        records_df = recent_df.unionByName(seed_df, allowMissingColumns=True).drop(
            "since"
        )
        readings = Timelines.of(
            records_df, key=["station_id"], order=["fetched_at"]
        ).last_by("record_id")
        detected_df = self._detect(readings).withColumns(
            {
                "status": when(col("is_alert"), RAISED).otherwise(WATCHED),
                "closed_on": coalesce(day_of("ended_at"), lit(OPEN_END_DATE)),
            }
        )
        with cached(detected_df.select(*columns)) as new_df:
            withdrawn_df = stale_df.join(
                new_df, list(self.stretch_spec.key), "left_anti"
            ).withColumn("status", lit(WITHDRAWN))
            output_dfs = (new_df, withdrawn_df, existing_df.where(~is_stale))
            self.stretches.replace_partitions(
                union_all(df.select(*columns) for df in output_dfs)
            )

    def _raised(self) -> DataFrame:
        return self.stretches.read().where(col("status") == RAISED)


class EmptyAlerts(_TimelineAlerts):
    """Raises one alert when a station has no bikes for ``polls`` consecutive readings.

    The next reading with at least one bike clears the alert.
    """

    name = "empty_alerts"
    polls = 3
    timeline_spec = _timeline_table_spec("bike_readings", bikes="int")
    stretch_spec = _interval_table_spec(
        "empty_alerts",
        "empty_since",
        alerted_at="timestamp_ntz",
        cleared_at="timestamp_ntz",
        first_polls="array<timestamp_ntz>",
    )

    def _detect(self, readings: Timelines) -> DataFrame:
        runs_df = (
            readings.where(isnotnull("bikes"))
            .runs(col("bikes") == 0, head_size=self.polls)
            .where("state")
        )
        first_polls = col("head.fetched_at")
        return runs_df.withColumns(
            {
                "first_polls": first_polls,
                "empty_since": first_polls[0],
                "alerted_at": get(first_polls, self.polls - 1),
                "cleared_at": col("ended_at"),
                "is_alert": col("n_rows") >= self.polls,
            }
        )

    def _opening_readings(self, intervals_df: DataFrame) -> DataFrame:
        polls_df = intervals_df.select(
            "station_id", "since", explode("first_polls").alias("fetched_at")
        )
        return polls_df.withColumn("bikes", lit(0))

    def result(self) -> DataFrame:
        return self._raised().select(
            "station_id", "empty_since", "alerted_at", "cleared_at"
        )


class SilentStations(_TimelineAlerts):
    """Raises one alert when a station is missing from its feed for over ``max_silence_hours``, until it reappears.

    An ongoing gap is measured against the latest reading across all stations. This is evaluated at read time, so a
    micro-batch does not need to update stations it does not contain.
    """

    name = "silent_stations"
    max_silence_hours = 3
    timeline_spec = _timeline_table_spec("sightings")
    stretch_spec = _interval_table_spec(
        "silences", "last_seen_at", resumed_at="timestamp_ntz"
    )

    def _detect(self, readings: Timelines) -> DataFrame:
        seen_at = col("fetched_at")
        resumed_at = col("next.fetched_at")
        readings_df = readings.with_adjacent().rows()
        gaps_df = readings_df.withColumns(
            {
                "last_seen_at": seen_at,
                "resumed_at": resumed_at,
                "ended_at": resumed_at,
                "is_alert": resumed_at > seen_at + hours(self.max_silence_hours),
            }
        )
        return gaps_df.where(
            col("is_alert") | ~day_of(resumed_at).eqNullSafe(day_of(seen_at))
        )

    def _opening_readings(self, intervals_df: DataFrame) -> DataFrame:
        return intervals_df.select(
            "station_id", "since", col("last_seen_at").alias("fetched_at")
        )

    def result(self) -> DataFrame:
        max_fetched_at = (
            self.timeline.newest_snapshot().agg(F.max("fetched_at")).scalar()
        )
        is_overdue = max_fetched_at > col("last_seen_at") + hours(
            self.max_silence_hours
        )
        ongoing_df = self.stretches.read([OPEN_END_DATE]).where(
            (col("status") != WITHDRAWN) & is_overdue
        )
        return (
            self._raised()
            .unionByName(ongoing_df)
            .select("station_id", "last_seen_at", "resumed_at")
        )
