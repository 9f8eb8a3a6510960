"""Load jobs that run on a dataset directory. Datasets are read-only: each job works on copies in scratch space."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from spokehouse.functions.times import format_snapshot_date
from spokehouse.operators.keyed import lookup_join, union_all
from spokehouse.operators.snapshots import latest_snapshot_date
from spokehouse.plans import history, star
from spokehouse.plans.guarded import QuarantiningFactLoader
from spokehouse.plans.rollback import roll_back
from spokehouse.plans.summaries import FactRetention, StationMeans
from spokehouse.schemas import (
    CITY_DIM,
    CITY_HISTORY,
    STATEMENT_HISTORY,
    STATION_DIM,
    STATION_FACTS,
    STATION_HISTORY,
    WAREHOUSE_TABLES,
    TableSpec,
)
from spokehouse.session import run_concurrently
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.feeds import NANTES, NANTES_LAYOUT, PARIS, REGISTER_FEED
from spokehouse.sources.warehouse import Warehouse


def city_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct city code and name pair in the history, with the date it was last seen."""
    return history.city_code_mapping(Dataset(spark, data_dir)["city_history"])


def city_name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code for each lower-cased city name, and the number of cities that have used the name."""
    return history.city_name_index(Dataset(spark, data_dir)["city_history"])


def paris_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated Paris records in the common station schema."""
    stations = history.to_station_rows(
        Dataset(spark, data_dir).network_records(PARIS), keep=["record_id"]
    )
    return history.deduplicate_records(stations)


def nantes_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated Nantes records in the common station schema, with city codes looked up by name."""
    data = Dataset(spark, data_dir)
    records = history.union_with_city_code(
        [data.network_records(NANTES)], data["city_history"]
    )
    stations = history.to_station_rows(records, keep=["record_id"])
    return history.deduplicate_records(stations)


def paris_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated Paris records in the common statement schema."""
    statements = history.to_statement_rows(
        Dataset(spark, data_dir).network_records(PARIS), keep=["record_id"]
    )
    return history.deduplicate_records(statements)


def nantes_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated Nantes records in the common statement schema."""
    statements = history.to_statement_rows(
        Dataset(spark, data_dir).network_records(NANTES), keep=["record_id"]
    )
    return history.deduplicate_records(statements)


def union_feed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated records of both networks in the common statement schema."""
    statements = history.to_statement_rows(
        Dataset(spark, data_dir).station_records(), keep=["feed", "record_id"]
    )
    return history.deduplicate_records(statements)


def preview_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the combined station history."""
    return history.preview_stations(Dataset(spark, data_dir)["station_history"])


def consolidate_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all city register polls and return the updated city history."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(data, CITY_HISTORY)
    history.consolidate_cities(warehouse, data.city_records())
    return warehouse.table(CITY_HISTORY).read()


def consolidate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all polls from both networks and return the updated station history."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(data, STATION_HISTORY)
    history.consolidate_stations(warehouse, data.station_feeds(), data["city_history"])
    return warehouse.table(STATION_HISTORY).read()


def consolidate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all polls from both networks and return the updated statement history."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(data, STATEMENT_HISTORY)
    history.consolidate_statements(warehouse, data.station_feeds())
    return warehouse.table(STATEMENT_HISTORY).read()


def _refreshed_dimension(
    data: Dataset, spec: TableSpec, source: TableSpec
) -> DataFrame:
    dimension = Warehouse.scratch_copy(data, spec).table(spec)
    star.refresh_dimension(dimension, data.newest(source.name))
    return dimension.read()


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city dimension, refreshed from the latest city snapshot."""
    return _refreshed_dimension(Dataset(spark, data_dir), CITY_DIM, CITY_HISTORY)


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station dimension, refreshed from the latest station snapshot."""
    return _refreshed_dimension(Dataset(spark, data_dir), STATION_DIM, STATION_HISTORY)


def fact_station_statement(
    spark: SparkSession, data_dir: str, run_date: dt.date | None = None
) -> DataFrame:
    """Load facts for ``run_date`` (by default the latest station snapshot date) and return the fact table."""
    data = Dataset(spark, data_dir)
    facts = Warehouse.scratch_copy(data, STATION_FACTS).table(STATION_FACTS)
    snapshots = map(
        data.newest, ("statement_history", "station_history", "city_history")
    )
    star.load_facts(
        facts,
        *snapshots,
        run_date=run_date or latest_snapshot_date(data["station_history"]),
    )
    return facts.read()


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema for every day in the history and return the fact table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(data, CITY_DIM, STATION_DIM, STATION_FACTS)
    star.backfill_star(
        warehouse,
        data["statement_history"],
        data["station_history"],
        data["city_history"],
    )
    return warehouse.table(STATION_FACTS).read()


def late_city_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover facts dropped because of a late-arriving city, and store them under their original dates."""
    data = Dataset(spark, data_dir)
    facts = Warehouse.in_scratch(spark).table(STATION_FACTS)
    facts.upsert(
        star.late_city_facts(
            data["statement_history"], data["station_history"], data["city_history"]
        )
    )
    recovered = lookup_join(
        facts.read(),
        star.city_first_seen_dates(data["city_history"]),
        ["city_id"],
        "inner",
    )
    return recovered.select(*STATION_FACTS.columns, "city_known_on")


def same_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each Paris poll as a rerun of its day and return the resulting facts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    star.load_polls_as_reruns(
        warehouse, data.network_records(PARIS), data.newest("city_history")
    )
    return warehouse.table(STATION_FACTS).read()


def incremental_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station means after two incremental loads: all history before the latest day, then that day."""
    data = Dataset(spark, data_dir)
    means = StationMeans(Warehouse.scratch_copy(data, STATION_FACTS))
    means.rebuild()
    new_facts = star.same_day_facts(data["statement_history"], data["station_history"])
    latest_date = latest_snapshot_date(data["statement_history"])
    means.load(new_facts.where(col("created_date") < latest_date))
    means.load(new_facts.where(col("created_date") == latest_date))
    return means.read()


def roll_up_old_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all but the last 28 days and return the weekly totals and remaining facts."""
    retention = FactRetention(
        Warehouse.scratch_copy(Dataset(spark, data_dir), STATION_FACTS)
    )
    retention.roll_up()
    return retention.read()


def guarded_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts with foreign key checks, retry after a dimension refresh, and report the outcome per city and day."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch_copy(data, CITY_DIM, STATION_DIM)
    loader = QuarantiningFactLoader(warehouse)
    batch_key = list(QuarantiningFactLoader.BATCH)
    initial_results = loader.offer(data["station_facts"]).withColumnRenamed(
        "n_orphans", "orphans_before"
    )
    run_concurrently(
        spark,
        lambda: star.refresh_dimension(
            warehouse.table(CITY_DIM), data.newest("city_history")
        ),
        lambda: star.refresh_dimension(
            warehouse.table(STATION_DIM), data.newest("station_history")
        ),
    )
    retry_results = loader.retry().drop("n_facts")

    orphans_after = zeroifnull("n_orphans")
    outcome = (
        when(col("orphans_before") == 0, "loaded")
        .when(orphans_after == 0, "retried")
        .otherwise("held")
    )
    report = initial_results.join(retry_results, batch_key, "left").withColumns(
        {"orphans_after": orphans_after, "outcome": outcome}
    )
    for count_col, table in (("n_stored", loader.facts), ("n_held", loader.held)):
        with_counts = report.join(
            table.read().groupBy(*batch_key).agg(count("*").alias(count_col)),
            batch_key,
            "left",
        )
        report = with_counts.withColumn(count_col, zeroifnull(count_col))
    return report.drop("n_orphans")


def roll_back_loads(
    spark: SparkSession, data_dir: str, cut_off: dt.date | None = None
) -> DataFrame:
    """Roll back loads, by default the last week's, and return each table's totals per station or city.

    The star schema is backfilled from the history first. ``cut_off`` is the last day to keep.
    """
    warehouse = Warehouse.scratch_copy(Dataset(spark, data_dir), *WAREHOUSE_TABLES)
    stations = warehouse.table(STATION_HISTORY)
    histories = (
        warehouse.table(spec).read()
        for spec in (STATEMENT_HISTORY, STATION_HISTORY, CITY_HISTORY)
    )
    star.backfill_star(warehouse, *histories)
    if cut_off or stations.days():
        roll_back(warehouse, cut_off or stations.days()[-1] - dt.timedelta(days=7))
    return union_all(_entity_totals(warehouse, spec) for spec in WAREHOUSE_TABLES)


def _entity_totals(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    df = warehouse.table(spec).read()
    return df.groupBy(
        lit(spec.name).alias("table_name"), col(spec.key[0]).alias("entity_id")
    ).agg(
        count("*").alias("n_rows"),
        F.max(spec.day_column or lit(None).cast("date")).alias("last_date"),
        (lit(None).cast("string") if spec.day_column else F.max("name")).alias("name"),
        F.sum(_measure_expression(spec)).alias("total"),
    )


def _measure_expression(spec: TableSpec) -> str:
    (measure,) = spec.columns.keys() & {
        "nb_inhabitants",
        "capacitty",
        "bicycle_available",
    }
    return measure


def _control_totals(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    df = warehouse.table(spec).read()
    totals = count("*").alias("n_rows"), F.sum(_measure_expression(spec)).alias("total")
    if spec.day_column:
        summary = (
            df.groupBy(spec.day_column)
            .agg(*totals)
            .withColumn("snapshot", format_snapshot_date(spec.day_column))
        )
    else:
        summary = df.agg(*totals).withColumn("snapshot", lit("all"))
    return summary.select(
        lit(spec.name).alias("table_name"), "snapshot", "n_rows", "total"
    )
