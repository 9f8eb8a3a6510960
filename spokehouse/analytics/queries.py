"""Report queries that run on a dataset folder. Any tables or files they write go to scratch space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.analytics import (
    availability,
    changes,
    demand,
    geography,
    intraday,
    rebalancing,
    sketches,
    trends,
)
from spokehouse.operators.keyed import latest_per_key, upsert_rows
from spokehouse.operators.snapshots import latest_snapshot_date, newest_snapshot
from spokehouse.plans import history, star
from spokehouse.schemas import CITY_DIM
from spokehouse.scratch import create_scratch_folder
from spokehouse.sources import geojson
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.feeds import PARIS
from spokehouse.sources.tables import Database


def docks_available_by_city(
    spark: SparkSession,
    data_dir: str,
    city_names: Sequence[str] = availability.DEFAULT_CITY_NAMES,
) -> DataFrame:
    """Return available docks in the selected cities on the latest day, as if the star schema had been refreshed.

    Cities are filtered first, so only their stations and facts for that day are joined. Nothing is written.
    """
    data = Dataset(spark, data_dir)
    station_history = data["station_history"]
    cities = data.newest("city_history")
    city_dim = upsert_rows(
        data["city_dim"], cities.select(*CITY_DIM.columns), CITY_DIM.key
    )
    selected_cities = availability.filter_cities_by_name(city_dim, city_names)

    stations = newest_snapshot(station_history).join(
        selected_cities.select(col("id").alias("city_code")), "city_code", "semi"
    )
    new_facts = star.snapshot_facts(
        data.newest("statement_history"),
        stations,
        cities,
        latest_snapshot_date(station_history),
    )
    stored_facts = newest_snapshot(data["station_facts"], of=station_history)
    stored_facts = stored_facts.join(
        selected_cities.select(col("id").alias("city_id")), "city_id", "semi"
    )
    all_facts = stored_facts.withColumn("is_new", lit(False)).unionByName(
        new_facts.withColumn("is_new", lit(True))
    )
    latest_facts = latest_per_key(all_facts, ["station_id", "city_id"], ["is_new"])
    return availability.docks_available_by_city(latest_facts, city_dim, city_names)


def sum_docks_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum available docks per city for the latest day in the fact table."""
    return availability.sum_docks_by_city(
        Dataset(spark, data_dir).newest("station_facts")
    )


def avg_bikes_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's average available bikes over all stored facts, with its name, code and address."""
    data = Dataset(spark, data_dir)
    return availability.avg_bikes_per_station(
        data["station_facts"], data["station_dim"]
    )


def avg_bikes_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average available bikes by station id, including stations missing from the dimension."""
    return availability.avg_bikes_by_station(Dataset(spark, data_dir)["station_facts"])


def live_docks_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return available docks and bikes per served city, directly from the latest polls."""
    data = Dataset(spark, data_dir)
    return availability.live_docks_by_city(data.station_feeds(), data.city_records())


def city_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current station capacity per city and per thousand inhabitants."""
    data = Dataset(spark, data_dir)
    return availability.city_capacity(
        data.newest("city_history"), data.newest("station_history")
    )


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bikes, available docks and stations by network, city and day, with subtotals."""
    return availability.availability_rollup(Dataset(spark, data_dir)["station_facts"])


def city_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's average bikes per station with the previous week."""
    data = Dataset(spark, data_dir)
    return availability.city_week_over_week(data["station_facts"], data["city_dim"])


def emptiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently empty stations in each city."""
    data = Dataset(spark, data_dir)
    return availability.emptiest_stations(data["station_facts"], data["station_dim"])


def _build_version_store(station_history: DataFrame) -> changes.StationVersionStore:
    store = changes.StationVersionStore(
        Database.in_scratch(station_history.sparkSession)
    )
    store.build(station_history)
    return store


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station history as an SCD Type 2 dimension and return that table."""
    return (
        _build_version_store(Dataset(spark, data_dir)["station_history"])
        .read()
        .drop("last_seen")
    )


def incremental_station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 dimension from earlier snapshots, then apply the latest snapshot incrementally."""
    station_history = Dataset(spark, data_dir)["station_history"]
    store = _build_version_store(
        station_history.where(
            col("created_date") < latest_snapshot_date(station_history)
        )
    )
    store.update(newest_snapshot(station_history))
    return store.read()


def station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of added, removed and updated stations."""
    return changes.station_changes(Dataset(spark, data_dir)["station_history"])


def city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city name and population changes, with the number of affected stations."""
    data = Dataset(spark, data_dir)
    return changes.city_changes(data["city_history"], data["station_history"])


def explain_dock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's change in available docks between loads by cause.

    The causes are usage, missing counts, and added, removed or moved stations.
    """
    return changes.explain_dock_changes(Dataset(spark, data_dir)["station_facts"])


def station_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise when each station was listed, missing or closed, and whether it still exists."""
    return changes.station_lifecycle(Dataset(spark, data_dir)["station_history"])


def station_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing seven-day moving average of each station's daily bike count."""
    return trends.moving_average(Dataset(spark, data_dir)["statement_history"])


def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each station's bike count to identify long-term increases or decreases."""
    return trends.station_trend(Dataset(spark, data_dir)["statement_history"])


def hourly_occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's occupancy by hour of day, for weekdays and weekends."""
    return intraday.hourly_occupancy_profile(Dataset(spark, data_dir).station_records())


def empty_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every interval in which a station had no bikes or no available docks."""
    return intraday.empty_full_episodes(Dataset(spark, data_dir).station_records())


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily pickups and returns at each station."""
    return intraday.station_flows(Dataset(spark, data_dir).station_records())


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily service level, weighting every reading by its duration."""
    return intraday.time_weighted_availability(
        Dataset(spark, data_dir).station_records()
    )


def city_bikes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the irregular Paris polls to an hourly series of bikes and available docks per city."""
    return intraday.city_bikes_as_of(Dataset(spark, data_dir).network_records(PARIS))


def truck_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely truck deliveries and collections from bike count changes too large to be caused by riders."""
    return demand.truck_visits(Dataset(spark, data_dir).station_records())


def lost_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's daily pickups lost to stockouts, using its baseline rate for those hours."""
    return demand.lost_pickups(Dataset(spark, data_dir).station_records())


def dock_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify stations that need more docks, fewer docks or only rebalancing."""
    return demand.dock_sizing(Dataset(spark, data_dir).station_records())


def _load_records_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return history.union_with_city_code(data.station_feeds(), data["city_history"])


def city_rush_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's estimated daily pickups and peak hour."""
    return demand.city_rush_hours(_load_records_with_city(spark, data_dir))


def city_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often both a bike and a dock were available, and how many stations fell short, per city and day."""
    return demand.city_service_levels(_load_records_with_city(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest neighbours within a kilometre of each current station."""
    return geography.nearest_stations(
        Dataset(spark, data_dir).newest("station_history")
    )


def nearest_available_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance to the nearest available bike for each day a station was empty."""
    data = Dataset(spark, data_dir)
    return geography.nearest_available_bike(
        data["statement_history"], data["station_history"]
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation in availability between stations within 500 metres of each other."""
    data = Dataset(spark, data_dir)
    return geography.neighbour_correlation(
        data.newest("station_history"), data.station_records()
    )


def availability_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average bikes and stockouts per map grid cell over the full history."""
    data = Dataset(spark, data_dir)
    return geography.availability_grid(
        data["statement_history"], data["station_history"]
    )


def export_city_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current stations as one GeoJSON document per city, then read back and return the features."""
    data = Dataset(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    features = geography.build_map_features(
        data.newest("station_history"), data.newest("statement_history")
    )
    geojson.write_city_maps(features, output_dir)
    return geojson.read_city_maps(spark, output_dir)


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current stations into contiguous service areas, across city and network boundaries."""
    return geography.assign_service_areas(
        Dataset(spark, data_dir).newest("station_history")
    )


def station_identity_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renumbered stations to the original id of their site."""
    return geography.resolve_station_identities(
        Dataset(spark, data_dir)["station_history"]
    )


def _load_current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return rebalancing.get_station_inventory(
        data.newest("station_history"), data.newest("statement_history")
    )


def rebalancing_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many bikes to add or remove at each station to equalise occupancy within its city."""
    return rebalancing.rebalancing_needs(_load_current_inventory(spark, data_dir))


def rebalancing_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short truck tours in each city that move bikes from surplus stations to deficit stations."""
    return rebalancing.rebalancing_routes(_load_current_inventory(spark, data_dir))


def approx_empty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of empty stations per city, weekly and overall, from stored daily sketches."""
    table = Database.in_scratch(spark).table(sketches.EMPTY_STATION_SKETCHES)
    table.replace_partitions(
        sketches.build_empty_station_sketches(Dataset(spark, data_dir)["station_facts"])
    )
    return sketches.estimate_empty_stations_by_period(table.read())


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station occupancy quantiles for each city in the Paris feed."""
    return sketches.occupancy_quantiles(Dataset(spark, data_dir).network_records(PARIS))


def approx_stockout_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities in the Paris feed that account for a large share of each day's stockout records."""
    return sketches.stockout_hotspots(Dataset(spark, data_dir).network_records(PARIS))
