"""Live availability per city."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    window,
)

from spokehouse.functions.text import is_valid_city_code
from spokehouse.functions.times import (
    day_of,
    hour_start,
    hours,
    is_in_dates,
    parse_utc_timestamp,
)
from spokehouse.operators.keyed import lookup_join, upsert_rows
from spokehouse.plans.history import POLL_ORDER, city_name_lookup, with_city_code
from spokehouse.schemas import TableSpec
from spokehouse.scratch import drop_materialized, materialize
from spokehouse.session import run_concurrently
from spokehouse.sources.tables import Database
from spokehouse.streaming.job import SHARDS, StreamJob

_CITY_TOTAL_COLUMNS = {
    "n_stations": "bigint",
    "free_docks": "bigint",
    "bikes": "bigint",
    "updated_at": "timestamp_ntz",
}

STATION_STATES = TableSpec(
    "station_states",
    {
        "station_id": "string",
        "city_id": "string",
        "free_docks": "int",
        "bikes": "int",
        "updated_at": "timestamp_ntz",
        "record_id": "bigint",
    },
    key=("station_id",),
    bucket_column="station_id",
    shards=SHARDS,
)
CITY_SUBTOTALS = TableSpec(
    "city_subtotals",
    {"city_id": "string", "station_shard": "int", **_CITY_TOTAL_COLUMNS},
    key=("city_id", "station_shard"),
    bucket_column="city_id",
    shards=SHARDS,
)
CITY_BOARD = TableSpec(
    "city_board",
    {"city_id": "string", "name": "string", **_CITY_TOTAL_COLUMNS},
    key=("city_id",),
    bucket_column="city_id",
    shards=SHARDS,
)
TIMELY_REPORTS = TableSpec(
    "timely_reports",
    {
        "record_id": "bigint",
        "city_code": "string",
        "reported_at": "timestamp_ntz",
        "bikes": "int",
        "day": "date",
    },
    key=("record_id", "day"),
    day_column="day",
)
UNTIMELY_REPORTS = TableSpec(
    "untimely_reports",
    {
        "record_id": "bigint",
        "station_id": "string",
        "fetched_at": "timestamp_ntz",
        "report_time": "string",
        "reason": "string",
        "day": "date",
    },
    key=("record_id", "day"),
    day_column="day",
)
CITY_WINDOWS = TableSpec(
    "city_windows",
    {
        "city_code": "string",
        "window_start": "timestamp_ntz",
        "n_records": "bigint",
        "n_empty": "bigint",
        "avg_bikes": "double",
        "day": "date",
    },
    key=("city_code", "window_start", "day"),
    day_column="day",
)


class CityBoard(StreamJob):
    """Aggregates free docks and bikes per city from each station's latest record, for a feed with city codes.

    Each city has one subtotal per station shard. A micro-batch recomputes the subtotals of its own shards, which also
    removes a relocated station from its previous city, and rewrites only the cities whose subtotals changed. The city
    totals are written before the subtotals, so a replayed micro-batch detects the same changes.
    """

    name = "city_board"
    cache_batches = False

    def __init__(self, database: Database, cities: DataFrame):
        super().__init__(database)
        self.cities = cities.where(is_valid_city_code("id")).select(
            col("id").alias("city_id"), "name"
        )
        self.states = database.table(STATION_STATES)
        self.subtotals = database.table(CITY_SUBTOTALS)
        self.board = database.table(CITY_BOARD)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        df = records_df.select(
            "station_id",
            "city_code",
            "bicycle_docks_available",
            "bicycle_available",
            *POLL_ORDER,
        )
        return df.toDF(*STATION_STATES.columns).dropna(subset="station_id")

    def apply(self, batch_df: DataFrame) -> None:
        batch = self.states.upsert_newest(batch_df, ["updated_at", "record_id"])
        key = CITY_SUBTOTALS.key
        states_df = self.states.rivals(batch).dropna(subset="city_id")
        new_df = _aggregate_totals(
            states_df.withColumns(
                {"station_shard": self.states.shard(), "n_stations": lit(1)}
            ),
            key,
        )
        existing_df = self.subtotals.read().where(
            col("station_shard").isin([p.shard for p in batch.sizes])
        )
        zeroed_df = (
            existing_df.select(*key)
            .join(new_df, list(key), "left_anti")
            .withColumn("n_stations", lit(0))
        )
        current_df = new_df.unionByName(zeroed_df, allowMissingColumns=True)
        changes_df = materialize(current_df.subtract(existing_df))
        change_batch = self.subtotals.checked(changes_df)

        cities_df = lookup_join(
            self.cities,
            change_batch.rows.select("city_id").distinct(),
            ["city_id"],
            "left_semi",
        )
        subtotals_df = upsert_rows(
            self.subtotals.rivals(change_batch), change_batch.rows, key
        )
        self.board.upsert(
            cities_df.join(_aggregate_totals(subtotals_df, ["city_id"]), "city_id")
        )
        self.subtotals.merge(change_batch)
        drop_materialized(changes_df)

    def result(self) -> DataFrame:
        return self.board.read().where(col("n_stations") > 0)


class CityWindows(StreamJob):
    """Aggregates one feed's availability per city over three-hour report-time windows that slide hourly.

    On-time records are deduplicated and stored, then used to recompute the windows for the dates a micro-batch
    affects. Records whose report time is 'unreadable', in the 'future' or 'overdue' are quarantined in
    ``untimely_reports``. City names are resolved against a lookup snapshot taken when the job is created.
    """

    name = "city_windows"
    window_hours = 3
    max_report_age_hours = 3

    def __init__(self, database: Database, city_history: DataFrame):
        super().__init__(database)
        self.names = materialize(city_name_lookup(city_history))
        self.timely = database.table(TIMELY_REPORTS)
        self.untimely = database.table(UNTIMELY_REPORTS)
        self.windows = database.table(CITY_WINDOWS)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        reported_at = col("reported_at")
        fetched_at = col("fetched_at")
        rejection_reason = (
            when(reported_at.isNull(), "unreadable")
            .when(reported_at > fetched_at, "future")
            .when(
                reported_at < fetched_at - hours(self.max_report_age_hours), "overdue"
            )
        )
        city_cols = [
            name for name in ("city_name", "city_code") if name in records_df.columns
        ]
        return (
            records_df.select(
                "record_id",
                "station_id",
                fetched_at,
                *city_cols,
                "report_time",
                "bicycle_available",
            )
            .withColumnRenamed("bicycle_available", "bikes")
            .withColumn("reported_at", parse_utc_timestamp(col("report_time")))
            .withColumn("reason", rejection_reason)
        )

    def apply(self, batch_df: DataFrame) -> None:
        rejected_df = batch_df.where(isnotnull("reason")).withColumn(
            "day", day_of("fetched_at")
        )
        run_concurrently(
            self.spark,
            lambda: self._count(batch_df),
            lambda: self.untimely.insert_missing(rejected_df),
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("day")

    def _count(self, batch_df: DataFrame) -> None:
        valid_df = with_city_code(batch_df.where(isnull("reason")), self.names)
        valid_df = (
            valid_df.withColumn("day", day_of("reported_at"))
            .select(*TIMELY_REPORTS.columns)
            .dropna()
        )
        report_days = self.timely.insert_missing(valid_df)
        if not report_days:
            return
        # Windows span midnight, so a day's reports also affect the last windows of the previous day.
        window_days = _with_adjacent_days(report_days, -1)
        hourly_df = (
            self.timely.read(_with_adjacent_days(window_days, 1))
            .groupBy("city_code", hour_start("reported_at").alias("hour"))
            .agg(
                count("*").alias("n"),
                count_if(col("bikes") == 0).alias("n_empty"),
                F.sum("bikes").alias("sum"),
            )
        )
        windows_df = (
            hourly_df.groupBy(
                "city_code", window("hour", f"{self.window_hours} hours", "1 hour")
            )
            .agg(
                F.sum("n").alias("n_records"),
                F.sum("n_empty").alias("n_empty"),
                (F.sum("sum") / F.sum("n")).alias("avg_bikes"),
            )
            .withColumns(
                {"window_start": col("window.start"), "day": day_of("window.start")}
            )
        )
        self.windows.replace_partitions(
            windows_df.where(is_in_dates("day", window_days))
        )


def _aggregate_totals(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_stations", "free_docks", "bikes")
    )
    return df.groupBy(*group_cols).agg(
        *sum_exprs, F.max("updated_at").alias("updated_at")
    )


def _with_adjacent_days(days: Iterable[dt.date], step: int) -> list[dt.date]:
    return sorted(
        {day + dt.timedelta(days=offset) for day in days for offset in (0, step)}
    )
