"""Entry points that run the data quality checks and audits on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.quality import (
    audits,
    counts,
    feed_health,
    intake,
    matching,
    payloads,
    repairs,
)
from spokehouse.schemas import HISTORY_TABLES
from spokehouse.sources.datasets import RECORD_TABLES, Dataset
from spokehouse.sources.feeds import NANTES
from spokehouse.sources.tables import Database


def _polled_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return {feed: dataset.records(feed) for feed in RECORD_TABLES}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records with a missing code."""
    return intake.missing_codes(_polled_feeds(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate codes within a poll, whether redeliveries or conflicts."""
    return intake.duplicate_codes(_polled_feeds(spark, data_dir))


def reject_bad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid polls, quarantine invalid polls in full, and report the outcome of each."""
    return intake.ingest_with_quarantine(
        _polled_feeds(spark, data_dir), Database.in_scratch(spark)
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose station or city is missing from its dimension table."""
    dataset = Dataset(spark, data_dir)
    return audits.orphan_facts(
        dataset["station_facts"], dataset["station_dim"], dataset["city_dim"]
    )


def fact_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many statements and bikes are excluded from the fact table each day, and why."""
    dataset = Dataset(spark, data_dir)
    return audits.summarise_dropped_facts(
        dataset["statement_history"],
        dataset["station_history"],
        dataset["city_history"],
    )


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the stored facts and the history tables."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_star(
        dataset["statement_history"],
        dataset["station_history"],
        dataset["city_history"],
        dataset["station_facts"],
    )


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or incomplete daily snapshots in each history table."""
    dataset = Dataset(spark, data_dir)
    return audits.snapshot_calendar(
        {spec.name: dataset[spec.name] for spec in HISTORY_TABLES}
    )


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the station history."""
    return audits.profile_text_columns(Dataset(spark, data_dir)["station_history"])


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a feed zone returned no usable response."""
    return feed_health.feed_outages(Dataset(spark, data_dir)["feed_responses"])


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each poll's coverage of its network's stations to detect incomplete polls."""
    return feed_health.poll_coverage(Dataset(spark, data_dir).station_records())


def report_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the age of station reports at fetch time, per feed and day."""
    return feed_health.report_freshness(Dataset(spark, data_dir).station_records())


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types that each feed sent per day."""
    return feed_health.schema_drift(Dataset(spark, data_dir)["feed_responses"])


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order records that arrived after a newer poll of the same station."""
    return feed_health.late_readings(Dataset(spark, data_dir).station_records())


def frozen_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least twelve hours in which a station's counts did not change."""
    return feed_health.frozen_counters(Dataset(spark, data_dir).station_records())


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose feed keeps repeating a report that is at least two days old."""
    return feed_health.stale_stations(Dataset(spark, data_dir)["statement_history"])


def capacity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's bikes and free docks with its capacity to find broken docks and impossible counts."""
    dataset = Dataset(spark, data_dir)
    return counts.capacity_mismatch(
        dataset["statement_history"], dataset["station_history"]
    )


def availability_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bike counts that are outliers for their station."""
    return counts.availability_anomalies(Dataset(spark, data_dir)["statement_history"])


def fill_missing_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each station's daily series with the last known counts."""
    return counts.fill_missing_statements(Dataset(spark, data_dir)["statement_history"])


def suggest_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a city for each name in the Nantes feed that has no exact match."""
    dataset = Dataset(spark, data_dir)
    return matching.suggest_city_matches(
        dataset.network_records(NANTES), dataset["city_history"]
    )


def infer_station_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a city for each current station without a valid one, by a vote of neighbouring stations."""
    dataset = Dataset(spark, data_dir)
    return matching.infer_station_city(
        dataset.newest("station_history"), dataset.newest("city_history")
    )


def repair_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a city code for each current station with no matching city, using its code, history or city name."""
    dataset = Dataset(spark, data_dir)
    return repairs.repair_city_codes(
        dataset["station_history"], dataset.newest("city_history")
    )


def repair_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stations with missing, swapped or outlying coordinates, with their most frequent position."""
    return repairs.repair_positions(Dataset(spark, data_dir)["station_history"])


def duplicate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites listed by both networks, which would be double-counted in city totals."""
    return matching.duplicate_stations(
        Dataset(spark, data_dir).newest("station_history")
    )
