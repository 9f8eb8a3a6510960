"""Streaming queries that process all available files in a dataset directory and write their tables to scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.schemas import STATEMENT_HISTORY
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.feeds import NANTES, PARIS
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.alerts import EmptyAlerts, SilentStations
from spokehouse.streaming.boards import CityBoard, CityWindows
from spokehouse.streaming.job import SHARDS
from spokehouse.streaming.loads import (
    DistinctReports,
    FactJoin,
    StatementLoad,
    StationDimLoad,
)


def _batch_and_streaming_datasets(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, Dataset]:
    return Dataset(spark, data_dir), Dataset(spark, data_dir, streaming=True)


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, parse and upsert streamed feed responses, and return the updated statement history."""
    batch, streams = _batch_and_streaming_datasets(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, shards=SHARDS)
    warehouse.copy_from(batch, [STATEMENT_HISTORY])
    return StatementLoad(warehouse).catch_up(streams["feed_responses"])


def stream_station_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the station dimension from both feeds. Late records never overwrite newer ones."""
    batch, streams = _batch_and_streaming_datasets(spark, data_dir)
    job = StationDimLoad(Warehouse.in_scratch(spark))
    job.start_from(batch["station_dim"])
    return job.catch_up(streams.station_records())


def stream_fact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows by joining statement and station rows that arrive on separate streams."""
    batch, streams = _batch_and_streaming_datasets(spark, data_dir)
    job = FactJoin(Warehouse.in_scratch(spark), batch.newest("city_history"))
    return job.catch_up(streams["statement_history"], streams["station_history"])


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate station reports across repeated polls of both feeds."""
    streams = Dataset(spark, data_dir, streaming=True)
    return DistinctReports(Warehouse.in_scratch(spark)).catch_up(
        streams.station_records()
    )


def stream_city_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live totals of available docks and bikes per city from each Paris station's latest record."""
    batch, streams = _batch_and_streaming_datasets(spark, data_dir)
    return CityBoard(
        Warehouse.in_scratch(spark), batch.newest("city_history")
    ).catch_up(streams.network_records(PARIS))


def stream_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the Nantes feed's availability per city over three-hour sliding windows of report time."""
    batch, streams = _batch_and_streaming_datasets(spark, data_dir)
    return CityWindows(Warehouse.in_scratch(spark), batch["city_history"]).catch_up(
        streams.network_records(NANTES)
    )


def stream_empty_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each station with no bikes for three consecutive polls, and when it was cleared."""
    streams = Dataset(spark, data_dir, streaming=True)
    return EmptyAlerts(Warehouse.in_scratch(spark)).catch_up(streams.station_records())


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of over three hours that a station was missing from its feed, and when it reappeared."""
    streams = Dataset(spark, data_dir, streaming=True)
    return SilentStations(Warehouse.in_scratch(spark)).catch_up(
        streams.station_records()
    )
