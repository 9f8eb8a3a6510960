"""Change tracking for stations and cities across snapshots.

History tables have one row per id and day, so a window partitioned by id is bounded by the number of days.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from spokehouse.operators.snapshots import snapshot_days, with_snapshot_as_of
from spokehouse.schemas import STATION_HISTORY, TableSpec
from spokehouse.scratch import materialize
from spokehouse.sources.tables import Database

VERSIONED_ATTRIBUTES = (
    "name",
    "city_code",
    "address",
    "longitude",
    "latitude",
    "status",
    "capacitty",
)
LOGGED_ATTRIBUTES = tuple(sorted((*VERSIONED_ATTRIBUTES, "city_name")))

# Feed status values that mark a station as out of service.
CLOSED_STATUSES = ("NON", "CLOSED")

STATION_VERSIONS = TableSpec(
    "station_versions",
    {
        "id": "string",
        "version_number": "int",
        "valid_from": "date",
        "valid_to": "date",
        "n_snapshots": "bigint",
        **{name: STATION_HISTORY.columns[name] for name in VERSIONED_ATTRIBUTES},
        "last_seen": "date",
    },
    key=("id", "version_number"),
)
CURRENT_VERSIONS = replace(
    STATION_VERSIONS, name="current_versions", key=("id",), bucket_column="id"
)
CLOSED_VERSIONS = replace(
    STATION_VERSIONS,
    name="closed_versions",
    key=("id", "valid_to"),
    day_column="valid_to",
)


def _station_history_window() -> Window:
    return Window.partitionBy("id").orderBy("created_date")


def build_station_versions(station_history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per run of unchanged attributes. ``valid_to`` is exclusive."""
    window = _station_history_window()
    attributes = struct(*VERSIONED_ATTRIBUTES)
    row_position = struct(row_number().over(window).alias("position"), "created_date")
    is_start, is_end = (
        ~lead(attributes, offset).over(window).eqNullSafe(attributes)
        for offset in (-1, 1)
    )
    boundaries = station_history.withColumns(
        {"place": row_position, "opens": is_start, "closes": is_end}
    ).where("opens OR closes")
    # Only boundary rows remain, so each version ends either on its start row or on the next row.
    end_position = when(col("closes"), col("place")).otherwise(
        lead("place").over(window)
    )
    start_rows = boundaries.withColumn("last", end_position).where("opens")
    return start_rows.select(
        "id",
        row_number().over(window).alias("version_number"),
        col("created_date").alias("valid_from"),
        lead("created_date").over(window).alias("valid_to"),
        (col("last.position") - col("place.position") + 1)
        .cast("bigint")
        .alias("n_snapshots"),
        *VERSIONED_ATTRIBUTES,
        col("last.created_date").alias("last_seen"),
    )


def compute_version_upserts(versions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute one new snapshot's upserts to the :func:`build_station_versions` output, without rescanning history.

    A station's current version is either extended, or closed and replaced by a new one. A snapshot row is ignored
    unless it is newer than the station's ``last_seen``.
    """
    current_versions = versions.where(isnull("valid_to")).select(
        "id", struct(*STATION_VERSIONS.columns).alias("current")
    )
    snapshot_date = col("created_date")
    version = col("current")
    is_unchanged = version.isNotNull() & (
        struct(*(version[name].alias(name) for name in VERSIONED_ATTRIBUTES))
        == struct(*VERSIONED_ATTRIBUTES)
    )
    extended_version = version.withField(
        "n_snapshots", version["n_snapshots"] + 1
    ).withField("last_seen", snapshot_date)
    new_version = struct(
        "id",
        (zeroifnull(version["version_number"]) + 1).alias("version_number"),
        snapshot_date.alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        lit(1).cast("bigint").alias("n_snapshots"),
        *VERSIONED_ATTRIBUTES,
        snapshot_date.alias("last_seen"),
    )
    upserts = when(is_unchanged, array(extended_version)).otherwise(
        array(version.withField("valid_to", snapshot_date), new_version)
    )
    return (
        snapshot.join(current_versions, "id", "left")
        .where(version.isNull() | (snapshot_date > version["last_seen"]))
        .select(inline(array_compact(upserts)))
    )


class StationVersionStore:
    """SCD Type 2 dimension stored in two tables, so updates rewrite current versions and only append closed ones."""

    def __init__(self, database: Database):
        self.current = database.table(CURRENT_VERSIONS)
        self.closed = database.table(CLOSED_VERSIONS)

    def build(self, station_history: DataFrame) -> None:
        """Backfill the empty tables from the full station history."""
        self._store(build_station_versions(station_history))

    def update(self, snapshot: DataFrame) -> None:
        """Apply one new snapshot incrementally. An interrupted update can be completed by rerunning it."""
        self._store(compute_version_upserts(self.current.read(), snapshot))

    def read(self) -> DataFrame:
        return self.closed.read().unionByName(self.current.read())

    def _store(self, versions: DataFrame) -> None:
        versions = materialize(versions)
        self.closed.insert_missing(versions.where(isnotnull("valid_to")))
        self.current.upsert(versions.where(isnull("valid_to")))


def station_changes(station_history: DataFrame) -> DataFrame:
    """Return the stations that 'appeared', 'vanished' or 'changed' between consecutive snapshots.

    A single window pass detects all three change types, avoiding a self-join of the history.
    """
    window = _station_history_window()
    calendar = broadcast(snapshot_days(station_history))
    diff_exprs = (
        when(~lag(name).over(window).eqNullSafe(col(name)), name)
        for name in LOGGED_ATTRIBUTES
    )
    diffs = station_history.select(
        "id",
        "created_date",
        lag("created_date").over(window).alias("listed_before"),
        lead("created_date").over(window).alias("listed_after"),
        concat_ws(",", *diff_exprs).alias("differences"),
    ).join(calendar, "created_date")

    def build_event(
        condition: Column,
        kind: str,
        date_col: str,
        previous_date_col: str,
        changed_columns: Column | None = None,
    ) -> Column:
        event = struct(
            col(date_col).alias("created_date"),
            col(previous_date_col).alias("previous_date"),
            lit(kind).alias("change_kind"),
            lit(changed_columns).cast("string").alias("changed_columns"),
        )
        return when(condition, event)

    in_previous_snapshot = col("listed_before") == col("previous_date")
    events = array(
        build_event(
            ~col("listed_before").eqNullSafe(col("previous_date")),
            "appeared",
            "created_date",
            "previous_date",
        ),
        build_event(
            in_previous_snapshot & (col("differences") != ""),
            "changed",
            "created_date",
            "previous_date",
            col("differences"),
        ),
        build_event(
            ~col("listed_after").eqNullSafe(col("next_date")),
            "vanished",
            "next_date",
            "created_date",
        ),
    )
    return diffs.select("id", inline(events)).where(isnotnull("change_kind"))


def city_changes(city_history: DataFrame, station_history: DataFrame) -> DataFrame:
    """Detect city name and population changes, with the city's station count as of each change."""
    attributes = struct("name", "nb_inhabitants")
    changed_cities = city_history.withColumn(
        "before", lag(attributes).over(_station_history_window())
    ).where(col("before") != attributes)
    stations_by_city_day = station_history.groupBy(
        col("city_code").alias("id"), col("created_date").alias("station_day")
    )
    return (
        with_snapshot_as_of(changed_cities, station_day=station_history)
        .join(stations_by_city_day.count(), ["id", "station_day"], "left")
        .select(
            "id",
            "created_date",
            col("before.name").alias("old_name"),
            col("name").alias("new_name"),
            col("before.nb_inhabitants").alias("old_inhabitants"),
            col("nb_inhabitants").alias("new_inhabitants"),
            zeroifnull("count").alias("n_stations"),
        )
    )


def station_lifecycle(station_history: DataFrame) -> DataFrame:
    """Summarise when each station was listed, its missed and closed snapshot counts, and whether it is current."""
    station_stats = station_history.groupBy("id").agg(
        F.min("created_date").alias("first_seen"),
        F.max("created_date").alias("last_seen"),
        count("*").alias("days_listed"),
        count_if(upper(trim("status")).isin(*CLOSED_STATUSES)).alias("days_closed"),
    )
    calendar = broadcast(snapshot_days(station_history))
    snapshots_spanned = col("last.snapshot_number") - col("first.snapshot_number") + 1
    return (
        station_stats.join(
            calendar.alias("first"), col("first_seen") == col("first.created_date")
        )
        .join(calendar.alias("last"), col("last_seen") == col("last.created_date"))
        .select(
            "id",
            "first_seen",
            "last_seen",
            "days_listed",
            (snapshots_spanned - col("days_listed")).alias("days_missed"),
            "days_closed",
            isnull("last.next_date").alias("is_current"),
        )
    )


def explain_dock_changes(facts: DataFrame) -> DataFrame:
    """Decompose the change in each city's free docks between consecutive loads into five additive components.

    A station present in the city in both loads contributes to ``by_usage``, or to ``by_null_counts`` if either count
    is null. A station present in only one contributes to ``by_city_change`` if the other load has it in a different
    city, and otherwise to ``by_added`` or ``by_removed``. Null and missing counts are treated as 0.
    """
    # The calendar has one row per day. Joining it maps each fact to two date pairs: once as current, once as previous.
    date_cols = ["created_date", "previous_date"]
    date_pairs = (
        snapshot_days(facts)
        .select(*date_cols)
        .dropna()
        .withColumn("day", explode(array(*date_cols)))
    )
    paired_facts = facts.withColumnRenamed("created_date", "day").join(
        broadcast(date_pairs), "day"
    )

    is_current = col("day") == col("created_date")
    docks_col = "bicycle_docks_available"
    transitions = (
        paired_facts.repartition("station_id", "created_date")
        .groupBy("station_id", "city_id", *date_cols)
        .agg(
            bool_or(~is_current).alias("was_here"),
            bool_or(is_current).alias("is_here"),
            F.sum(when(~is_current, col(docks_col))).alias("previous_docks"),
            F.sum(when(is_current, col(docks_col))).alias("docks"),
        )
    )
    station_date_window = Window.partitionBy("station_id", "created_date")
    cause = (
        when(isnotnull("previous_docks") & isnotnull("docks"), "by_usage")
        .when(col("was_here") & col("is_here"), "by_null_counts")
        .when(
            F.max("was_here").over(station_date_window)
            & F.max("is_here").over(station_date_window),
            "by_city_change",
        )
        .when(col("is_here"), "by_added")
        .otherwise("by_removed")
    )
    dock_delta = zeroifnull("docks") - zeroifnull("previous_docks")
    causes = ("by_usage", "by_null_counts", "by_city_change", "by_added", "by_removed")
    totals = (
        zeroifnull(F.sum(name)).alias(name) for name in ("previous_docks", "docks")
    )
    deltas_by_cause = (
        F.sum(when(col("cause") == name, dock_delta).otherwise(0)).alias(name)
        for name in causes
    )
    return (
        transitions.withColumn("cause", cause)
        .groupBy("city_id", *date_cols)
        .agg(*totals, *deltas_by_cause)
    )
