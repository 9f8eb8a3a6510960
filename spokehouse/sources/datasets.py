"""Read-only access to a dataset folder containing one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse import files
from spokehouse.functions.times import day_of
from spokehouse.operators.keyed import union_all
from spokehouse.operators.snapshots import newest_snapshot
from spokehouse.schemas import WAREHOUSE_TABLES, ddl
from spokehouse.sources.feeds import (
    DEFAULT_NETWORKS,
    REGISTER_FEED,
    Network,
    normalise_cities,
    normalise_stations,
)
from spokehouse.sources.responses import RESPONSE_COLUMNS

_POSITION = "struct<lon: double, lat: double>"
_ARRIVAL_COLUMNS = {"record_id": "bigint", "fetched_at": "timestamp_ntz"}

TABLE_COLUMNS = {
    "feed_responses": RESPONSE_COLUMNS,
    "paris_records": {
        **_ARRIVAL_COLUMNS,
        "stationcode": "string",
        "name": "string",
        "nom_arrondissement_communes": "string",
        "code_insee_commune": "string",
        "coordonnees_geo": _POSITION,
        "is_installed": "string",
        "capacity": "int",
        "numdocksavailable": "int",
        "numbikesavailable": "int",
        "duedate": "string",
    },
    "nantes_records": {
        **_ARRIVAL_COLUMNS,
        "number": "string",
        "name": "string",
        "contract_name": "string",
        "address": "string",
        "position": _POSITION,
        "status": "string",
        "bike_stands": "int",
        "available_bike_stands": "string",
        "available_bikes": "int",
        "last_update": "string",
    },
    "commune_records": {
        **_ARRIVAL_COLUMNS,
        "code": "string",
        "nom": "string",
        "population": "int",
    },
    **{spec.name: spec.columns for spec in WAREHOUSE_TABLES},
}

RECORD_TABLES = {
    "paris": "paris_records",
    "nantes": "nantes_records",
    REGISTER_FEED: "commune_records",
}


class Dataset:
    """Reads a dataset's tables with explicit schemas, in batch mode or as file streams if ``streaming`` is set.

    Streams process a backlog in micro-batches of about ``batch_bytes``.

    In the record tables, a *poll* is all records of one feed with the same ``fetched_at``. For a given station, a
    higher ``record_id`` means a later arrival, and rows with the same ``record_id`` are redeliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        streaming: bool = False,
        batch_bytes: int = 2**36,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.streaming = streaming
        self.batch_bytes = batch_bytes

    def __getitem__(self, table: str) -> DataFrame:
        columns = TABLE_COLUMNS[table]
        folder = files.escape_glob(self.folder)
        if self.streaming:
            reader = self.spark.readStream.schema(ddl(columns)).option(
                "maxBytesPerTrigger", self.batch_bytes
            )
            # File streams require a directory or a glob, and only a glob also matches single-file tables.
            return reader.parquet(f"{folder}/{{{table}.parquet}}")
        return (
            self.spark.read.schema(ddl(columns))
            .parquet(f"{folder}/{table}.parquet")
            .select(*columns)
        )

    def newest(self, table: str) -> DataFrame:
        """Return the latest snapshot of a dated table."""
        return newest_snapshot(self[table])

    def records(self, feed: str) -> DataFrame:
        """Return a feed's raw records with ``feed`` and ``run_date`` columns added."""
        return self[RECORD_TABLES[feed]].withColumns(
            {"feed": lit(feed), "run_date": day_of("fetched_at")}
        )

    def city_records(self) -> DataFrame:
        return normalise_cities(self.records(REGISTER_FEED))

    def network_records(self, network: Network) -> DataFrame:
        return normalise_stations(self.records(network.feed), [network])

    def station_feeds(self) -> list[DataFrame]:
        """Return one DataFrame of normalised records per network."""
        return [self.network_records(network) for network in DEFAULT_NETWORKS]

    def station_records(self) -> DataFrame:
        """Union the normalised records of both networks, dropping ``city_code``, which only one of them has."""
        return union_all(records.drop("city_code") for records in self.station_feeds())
