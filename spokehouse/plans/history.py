"""Load normalised feed records into the three daily history tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, struct

from spokehouse.functions.text import name_key
from spokehouse.functions.times import parse_local_date
from spokehouse.operators.keyed import (
    latest_per_key,
    lookup_join,
    disable_broadcast,
    union_all,
)
from spokehouse.operators.skew import repartition_by_row_count
from spokehouse.schemas import (
    CITY_HISTORY,
    STATEMENT_HISTORY,
    STATION_HISTORY,
    TableSpec,
)
from spokehouse.scratch import cached, materialize
from spokehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Sort columns that determine the latest record per entity and day, for polls and landed payloads respectively.
POLL_ORDER = ("fetched_at", "record_id")
PAYLOAD_ORDER = ("response_id", "element_index")

REJECTED_POLLS = TableSpec(
    "refused_polls",
    {
        "feed": "string",
        "fetched_at": "timestamp_ntz",
        "n_null_codes": "bigint",
        "created_date": "date",
    },
    key=("feed", "fetched_at", "created_date"),
    day_column="created_date",
)


def city_code_mapping(city_history: DataFrame) -> DataFrame:
    """Return each distinct city code and name pair in the history, with the date it was last seen."""
    pairs = city_history.groupBy(
        col("id").alias("city_code"), col("name").alias("city_name")
    )
    return pairs.agg(F.max("created_date").alias("last_seen"))


def city_name_index(city_history: DataFrame) -> DataFrame:
    """Map each lower-cased name, including former names, to its most recent code. Ties go to the greatest code."""
    return (
        city_code_mapping(city_history)
        .where(isnotnull("city_name"))
        .groupBy(name_key("city_name").alias("name_key"))
        .agg(
            F.max(struct("last_seen", "city_code")).alias("bearer"),
            count_distinct("city_code").alias("n_codes"),
        )
        .select("name_key", "bearer.city_code", "bearer.last_seen", "n_codes")
    )


def city_name_lookup(city_history: DataFrame) -> DataFrame:
    """Return the name-to-code lookup table for :func:`with_city_code`.

    Spark estimates it to be as large as the history. When records far outnumber cities, materialize it first so that
    the records are not shuffled before Spark discovers that the lookup is small.
    """
    return city_name_index(city_history).select("name_key", "city_code")


def with_city_code(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Look up ``city_code`` by ``city_name`` if the column is missing. No rows are added or dropped."""
    if "city_code" in records.columns:
        return records
    return lookup_join(
        records.withColumn("name_key", name_key("city_name")), lookup, ["name_key"]
    ).drop("name_key")


def union_with_city_code(
    feeds: Sequence[DataFrame], city_history: DataFrame
) -> DataFrame:
    """Union the records of several feeds, adding ``city_code`` to feeds that lack it."""
    lookup = materialize(city_name_lookup(city_history))
    return union_all(with_city_code(records, lookup) for records in feeds)


def to_station_rows(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project station records, which must include ``city_code``, to the station history schema."""
    return records.withColumnRenamed("station_id", "id").select(
        *keep, *STATION_HISTORY.columns
    )


def to_statement_rows(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project station records to the statement history schema."""
    dated_records = records.withColumn(
        "last_statement_date", parse_local_date(col("report_time"))
    )
    return dated_records.select(*keep, *STATEMENT_HISTORY.columns)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Requires a ``record_id`` column.

    Nearly all rows are unique, so map-side aggregation would only hold each input split in memory.
    """
    return repartition_by_row_count(records, ["record_id"], records.count()).distinct()


def daily_cities(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Build city history rows from the latest record per city and day."""
    cities = records.withColumnRenamed("code", "id").select(
        *CITY_HISTORY.columns, *order
    )
    return latest_per_key(cities, CITY_HISTORY.key, order).select(*CITY_HISTORY.columns)


def daily_stations(
    feeds: Sequence[DataFrame], city_history: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Build station history rows from the latest record per station and day, deduplicating before the city lookup."""
    lookup = city_name_lookup(city_history)

    def transform_feed(records: DataFrame) -> DataFrame:
        attributes = [
            name for name in STATION_HISTORY.columns if name in records.columns
        ]
        latest = latest_per_key(
            records.select("station_id", *attributes, *order),
            ["station_id", "created_date"],
            order,
        )
        return to_station_rows(with_city_code(latest, lookup))

    return union_all(map(transform_feed, feeds))


def daily_statements(
    feeds: Sequence[DataFrame], order: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Build statement history rows from the latest record per station and day, regardless of ``report_time``."""
    columns = [
        *STATEMENT_HISTORY.key,
        "bicycle_docks_available",
        "bicycle_available",
        "report_time",
        *order,
    ]
    records = union_all(feed.select(*columns) for feed in feeds)
    return to_statement_rows(
        latest_per_key(records, STATEMENT_HISTORY.key, order), keep
    )


def reject_incomplete_polls(
    warehouse: Warehouse, feeds: Sequence[DataFrame]
) -> list[DataFrame]:
    """Remove polls that contain a null ``code`` from each feed, and record them in ``refused_polls``."""
    null_code_records = union_all(
        feed.where(isnull("code")).select(*REJECTED_POLLS.key, "record_id")
        for feed in feeds
    )
    audit_table = warehouse.table(REJECTED_POLLS)
    incomplete_polls = (
        null_code_records.distinct()
        .groupBy(*REJECTED_POLLS.key)
        .agg(count("*").alias("n_null_codes"))
    )
    with cached(incomplete_polls):
        rejected = audit_table.checked(incomplete_polls)
        audit_table.merge(rejected)
    if not rejected.n_rows:
        return list(feeds)
    log.warning(
        "refused %d poll(s) that hold a record without code; see %s",
        rejected.n_rows,
        audit_table.location,
    )
    return [
        lookup_join(
            feed, audit_table.read(rejected.days), ["feed", "fetched_at"], "left_anti"
        )
        for feed in feeds
    ]


def consolidate_cities(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert city register polls into the city history. A later poll on the same day overwrites the cities it lists."""
    (accepted,) = reject_incomplete_polls(warehouse, [records])
    warehouse.table(CITY_HISTORY).upsert(daily_cities(accepted, POLL_ORDER))


def consolidate_stations(
    warehouse: Warehouse, feeds: Sequence[DataFrame], city_history: DataFrame
) -> None:
    """Upsert station feed polls into the station history, resolving city names against ``city_history``."""
    accepted = reject_incomplete_polls(warehouse, feeds)
    warehouse.table(STATION_HISTORY).upsert(
        daily_stations(accepted, city_history, POLL_ORDER)
    )


def consolidate_statements(warehouse: Warehouse, feeds: Sequence[DataFrame]) -> None:
    """Upsert station feed polls into the statement history."""
    accepted = reject_incomplete_polls(warehouse, feeds)
    warehouse.table(STATEMENT_HISTORY).upsert(daily_statements(accepted, POLL_ORDER))


def join_same_day_station(
    statement_history: DataFrame, station_history: DataFrame
) -> DataFrame:
    """Inner join statements to their station's attributes from the same day."""
    stations = disable_broadcast(station_history.withColumnRenamed("id", "station_id"))
    return statement_history.join(stations, list(STATEMENT_HISTORY.key))


def preview_stations(station_history: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows, sorted by key so that the result is deterministic."""
    return station_history.orderBy(*STATION_HISTORY.key).limit(n_rows)
