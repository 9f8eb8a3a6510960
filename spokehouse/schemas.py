"""The warehouse's data model: three daily history tables and the star schema derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def ddl(columns: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from unions and joins."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(dtype).alias(name) for name, dtype in columns.items()))
        .limit(0)
    )


@dataclass(frozen=True)
class TableSpec:
    """The schema, partitioning and constraints of a stored table."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    day_column: str | None = None
    """The date partition column. It is part of the key."""
    bucket_column: str | None = None
    """The id column used for bucketing or sharding, if any."""
    shards: int | None = None
    """Hash partitions of that id per day, unless the database overrides it. A batch touches only its own shards."""
    bucketed: bool = True
    """False for tables that are sharded but never bucketed, because a single id can have many rows."""
    split_by: str | None = None
    """An additional low-cardinality partition column with simple string values, for append-only tables."""
    not_null: tuple[str, ...] = ()
    """Non-nullable columns in addition to the key."""
    foreign_keys: Mapping[str, TableSpec] = field(default_factory=dict)
    """Key columns that must reference an ``id`` in another table."""
    defaults_to_run_date: tuple[str, ...] = ()
    """Columns that default to the run date when a batch omits them."""
    alias: str | None = None
    """An alternative table name for use in SQL."""

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.not_null


CITY_HISTORY = TableSpec(
    "city_history",
    {"id": "string", "name": "string", "nb_inhabitants": "int", "created_date": "date"},
    key=("id", "created_date"),
    day_column="created_date",
    bucket_column="id",
    alias="consolidate_city",
)

# The spelling "capacitty" is part of the published schema that users' SQL relies on.
STATION_HISTORY = TableSpec(
    "station_history",
    {
        "id": "string",
        "code": "string",
        "name": "string",
        "city_name": "string",
        "city_code": "string",
        "address": "string",
        "longitude": "float",
        "latitude": "float",
        "status": "string",
        "created_date": "date",
        "capacitty": "int",
    },
    key=("id", "created_date"),
    day_column="created_date",
    bucket_column="id",
    not_null=("code",),
    alias="consolidate_station",
)

STATEMENT_HISTORY = TableSpec(
    "statement_history",
    {
        "station_id": "string",
        "bicycle_docks_available": "int",
        "bicycle_available": "int",
        "last_statement_date": "date",
        "created_date": "date",
    },
    key=("station_id", "created_date"),
    day_column="created_date",
    bucket_column="station_id",
    alias="consolidate_station_statement",
)

CITY_DIM = TableSpec(
    "city_dim",
    {"id": "string", "name": "string", "nb_inhabitants": "int"},
    key=("id",),
    bucket_column="id",
    alias="dim_city",
)

STATION_DIM = TableSpec(
    "station_dim",
    {
        "id": "string",
        "code": "string",
        "name": "string",
        "address": "string",
        "longitude": "float",
        "latitude": "float",
        "status": "string",
        "capacitty": "int",
    },
    key=("id",),
    bucket_column="id",
    alias="dim_station",
)

STATION_FACTS = TableSpec(
    "station_facts",
    {
        "station_id": "string",
        "city_id": "string",
        "bicycle_docks_available": "int",
        "bicycle_available": "int",
        "last_statement_date": "timestamp_ntz",
        "created_date": "date",
    },
    key=("station_id", "city_id", "created_date"),
    day_column="created_date",
    bucket_column="station_id",
    foreign_keys={"station_id": STATION_DIM, "city_id": CITY_DIM},
    defaults_to_run_date=("created_date",),
    alias="fact_station_statement",
)

HISTORY_TABLES = (CITY_HISTORY, STATION_HISTORY, STATEMENT_HISTORY)
STAR_TABLES = (CITY_DIM, STATION_DIM, STATION_FACTS)
WAREHOUSE_TABLES = HISTORY_TABLES + STAR_TABLES
