"""Build the star schema (two dimensions and the daily fact table) from the history tables."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from spokehouse.functions.text import is_placeholder_code, is_valid_city_code
from spokehouse.functions.times import midnight
from spokehouse.operators.constraints import BatchValidationError
from spokehouse.operators.keyed import (
    latest_per_key,
    lookup_join,
    upsert_rows,
    disable_broadcast,
)
from spokehouse.operators.snapshots import with_snapshot_as_of
from spokehouse.operators.timelines import Timelines
from spokehouse.plans.history import reject_incomplete_polls, to_statement_rows
from spokehouse.plans.journal import Snapshots
from spokehouse.schemas import CITY_DIM, HISTORY_TABLES, STATION_DIM, STATION_FACTS
from spokehouse.scratch import materialize
from spokehouse.session import run_concurrently
from spokehouse.sources.tables import StoredTable
from spokehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"


def to_fact_rows(statements: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project statements that already have a ``city_id`` to the fact table schema, plus the ``keep`` columns."""
    with_timestamp = statements.withColumn(
        "last_statement_date", midnight("last_statement_date")
    )
    return with_timestamp.select(*STATION_FACTS.columns, *keep)


def station_cities(stations: DataFrame) -> DataFrame:
    """Return ``station_id``, ``city_id`` and ``created_date`` for station rows with a valid city code."""
    valid_stations = stations.where(is_valid_city_code("city_code"))
    return valid_stations.select(
        col("id").alias("station_id"), col("city_code").alias("city_id"), "created_date"
    )


def filter_known_cities(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep rows whose ``city_id`` exists in the given city snapshot and is not a placeholder."""
    city_ids = cities.where(is_valid_city_code("id")).select(col("id").alias("city_id"))
    return lookup_join(df, city_ids, ["city_id"], "left_semi")


def snapshot_facts(
    statements: DataFrame,
    stations: DataFrame,
    cities: DataFrame,
    run_date: dt.date | Column,
) -> DataFrame:
    """Build a run's facts from one snapshot of each history table, keeping only stations in a known city.

    The snapshots are joined on id only, so today's statements can use yesterday's city register.
    """
    matched = filter_known_cities(
        statements.join(station_cities(stations).drop("created_date"), "station_id"),
        cities,
    )
    return to_fact_rows(matched.withColumn("created_date", lit(run_date).cast("date")))


def same_day_facts(
    statement_history: DataFrame, station_history: DataFrame
) -> DataFrame:
    """Build facts using each station's city code from the same day, without checking it against the register."""
    city_lookup = disable_broadcast(station_cities(station_history))
    return to_fact_rows(
        statement_history.join(city_lookup, ["station_id", "created_date"])
    )


def refresh_dimension(dimension: StoredTable, snapshot: DataFrame) -> None:
    """Upsert a snapshot into its dimension. Members missing from the snapshot keep their existing attributes."""
    dimension.upsert(snapshot.select(*dimension.spec.columns))


def load_facts(
    facts: StoredTable,
    statements: DataFrame,
    stations: DataFrame,
    cities: DataFrame,
    run_date: dt.date | Column,
    parents: Mapping[str, DataFrame] | None = None,
) -> None:
    """Validate and upsert the :func:`snapshot_facts` of one run."""
    facts.upsert(
        snapshot_facts(statements, stations, cities, run_date), parents=parents
    )


def insert_fact_batches(
    facts: StoredTable,
    batches: Sequence[DataFrame],
    run_date: dt.date,
    parents: Mapping[str, DataFrame] | None = None,
) -> dict[int, str]:
    """Upsert fact batches from other producers one at a time, and return rejection reasons by batch index.

    Columns are matched by name and cast, and an omitted date defaults to the run date. If the dimensions are passed as
    ``parents``, batches that reference an unknown station or city are also rejected.
    """
    rejection_reasons = {}
    for index, batch in enumerate(batches):
        try:
            facts.upsert(batch, run_date=run_date, parents=parents)
        except BatchValidationError as error:
            log.warning("fact batch %d was not loaded: %s", index, error.reason)
            rejection_reasons[index] = error.reason
    return rejection_reasons


def refresh_star(
    warehouse: Warehouse,
    run_date: dt.date,
    snapshots: Snapshots | None = None,
    is_superseded: bool = False,
) -> None:
    """Load the dimensions and then the facts from one snapshot of each history table (the latest by default).

    Facts are dated ``run_date`` regardless of the snapshot dates. A run that ``is_superseded`` by a later one only
    inserts missing dimension members, so it does not overwrite newer attributes.
    """
    snapshots = snapshots or Snapshots.newest(warehouse)
    if snapshots.statements > run_date:
        log.warning(
            "the facts of %s are made from later statements, as the history has moved on",
            run_date,
        )
    cities, stations, statements = (
        warehouse.table(spec).read([day])
        for spec, day in zip(HISTORY_TABLES, snapshots)
    )

    def refresh(dimension: StoredTable, snapshot: DataFrame) -> None:
        members = snapshot.select(*dimension.spec.columns)
        if is_superseded:
            dimension.insert_missing(members)
        else:
            # Stored snapshots already satisfy the history table's constraints, which include the dimension's.
            dimension.replace_partitions(
                upsert_rows(dimension.read(), members, dimension.spec.key)
            )

    city_dim = warehouse.table(CITY_DIM)
    station_dim = warehouse.table(STATION_DIM)
    run_concurrently(
        warehouse.spark,
        lambda: refresh(city_dim, cities),
        lambda: refresh(station_dim, stations),
    )
    parents = warehouse.parents_of(STATION_FACTS)
    load_facts(
        warehouse.table(STATION_FACTS), statements, stations, cities, run_date, parents
    )


def with_station_as_of(
    statement_history: DataFrame, station_history: DataFrame, city_history: DataFrame
) -> DataFrame:
    """As-of join each statement to the latest snapshots on or before its date, as a load on that day would.

    Adds ``has_station``, the station's ``city_id``, and ``city_day`` (the date of the city snapshot).
    """
    statements = with_snapshot_as_of(
        statement_history, station_day=station_history, city_day=city_history
    )
    stations = disable_broadcast(station_history).select(
        col("id").alias("station_id"),
        col("created_date").alias("station_day"),
        col("city_code").alias("city_id"),
        lit(True).alias("has_station"),
    )
    return statements.join(stations, ["station_id", "station_day"], "left").drop(
        "station_day"
    )


def with_load_outcome(statements: DataFrame, city_history: DataFrame) -> DataFrame:
    """Add ``outcome`` to the output of :func:`with_station_as_of`, or to aggregates grouped by the columns it adds.

    The outcome is one of 'no_station', 'null_city_code', 'zero_city_code', 'unknown_city' or 'loaded'.
    """
    cities = disable_broadcast(city_history).select(
        col("id").alias("city_id"),
        col("created_date").alias("city_day"),
        lit(True).alias("has_city"),
    )
    outcome = (
        when(isnull("has_station"), "no_station")
        .when(isnull("city_id"), "null_city_code")
        .when(is_placeholder_code("city_id"), "zero_city_code")
        .when(isnull("has_city"), "unknown_city")
        .otherwise(LOADED)
    )
    return lookup_join(statements, cities, ["city_id", "city_day"]).withColumn(
        "outcome", outcome
    )


def backfill_star(
    warehouse: Warehouse,
    statement_history: DataFrame,
    station_history: DataFrame,
    city_history: DataFrame,
) -> None:
    """Backfill the star schema from the full history in one job, with the same result as daily loads."""

    def refresh_from_history(dimension: StoredTable, history: DataFrame) -> None:
        members = history.select(*dimension.spec.columns, "created_date")
        refresh_dimension(dimension, latest_per_key(members, ["id"], ["created_date"]))

    city_dim = warehouse.table(CITY_DIM)
    station_dim = warehouse.table(STATION_DIM)
    run_concurrently(
        warehouse.spark,
        lambda: refresh_from_history(city_dim, city_history),
        lambda: refresh_from_history(station_dim, station_history),
    )
    statements = with_station_as_of(statement_history, station_history, city_history)
    loadable = with_load_outcome(statements, city_history).where(
        col("outcome") == LOADED
    )
    warehouse.table(STATION_FACTS).upsert(
        to_fact_rows(loadable), parents=warehouse.parents_of(STATION_FACTS)
    )


def late_city_facts(
    statement_history: DataFrame, station_history: DataFrame, city_history: DataFrame
) -> DataFrame:
    """Return facts the daily load dropped because of a late-arriving city, first registered on ``city_known_on``."""
    joined = lookup_join(
        station_cities(station_history),
        city_first_seen_dates(city_history),
        ["city_id"],
        "inner",
    )
    # Materialize this small result so Spark knows its size and can avoid shuffling the statements.
    late_city_stations = materialize(
        joined.where(col("city_known_on") > col("created_date"))
    )
    return to_fact_rows(
        statement_history.join(late_city_stations, ["station_id", "created_date"]),
        keep=["city_known_on"],
    )


def city_first_seen_dates(city_history: DataFrame) -> DataFrame:
    """Return the date each ``city_id`` first appeared in the register, as ``city_known_on``."""
    return city_history.groupBy(col("id").alias("city_id")).agg(
        F.min("created_date").alias("city_known_on")
    )


def load_polls_as_reruns(
    warehouse: Warehouse, records: DataFrame, cities: DataFrame
) -> None:
    """Upsert facts from a feed with city codes, treating each poll as a rerun of that day's load.

    A rerun only overwrites matching keys, and the key includes the city. A station that changes city between polls
    therefore has two facts that day, and a station missing from later polls keeps its earlier fact.
    """
    (accepted,) = reject_incomplete_polls(warehouse, [records])
    value_cols = [
        "bicycle_docks_available",
        "bicycle_available",
        "report_time",
        "fetched_at",
    ]
    candidates = accepted.withColumnRenamed("city_code", "city_id").select(
        *STATION_FACTS.key, *value_cols, "record_id"
    )
    per_poll = (
        Timelines.of(candidates, key=["station_id"], order=["fetched_at"])
        .last_by("record_id")
        .rows()
    )
    per_day = filter_known_cities(
        latest_per_key(per_poll, STATION_FACTS.key, ["fetched_at"]), cities
    )
    warehouse.table(STATION_FACTS).upsert(
        to_fact_rows(to_statement_rows(per_day, keep=["city_id"]))
    )
