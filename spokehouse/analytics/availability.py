"""Bike and dock availability by city and station. Facts are aggregated before being joined to dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    grouping,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from spokehouse.functions.text import is_valid_city_code, name_key, network_prefix
from spokehouse.functions.times import week_start
from spokehouse.operators.keyed import latest_per_key, top_n_per_key, union_all
from spokehouse.plans import history
from spokehouse.plans.summaries import FactRetention
from spokehouse.schemas import CITY_DIM, STATION_DIM, STATION_FACTS, STATION_HISTORY
from spokehouse.sources.warehouse import Warehouse

# Default cities for the available-docks report.
DEFAULT_CITY_NAMES = ("paris", "nantes", "vincennes")


def sum_docks_by_city(facts: DataFrame) -> DataFrame:
    return facts.groupBy("city_id").agg(
        F.sum("bicycle_docks_available").alias("sum_bicycle_docks_available")
    )


def filter_cities_by_name(city_dim: DataFrame, city_names: Sequence[str]) -> DataFrame:
    return city_dim.where(name_key("name").isin([name.lower() for name in city_names]))


def docks_available_by_city(
    day_facts: DataFrame,
    city_dim: DataFrame,
    city_names: Sequence[str] = DEFAULT_CITY_NAMES,
) -> DataFrame:
    """Sum one day's available docks per named city (case-insensitive). Cities that share a name are not merged."""
    totals = sum_docks_by_city(day_facts).join(
        filter_cities_by_name(city_dim, city_names), col("city_id") == col("id")
    )
    return totals.select("name", "sum_bicycle_docks_available")


def avg_bikes_by_station(facts: DataFrame) -> DataFrame:
    """Average the available bikes per station. Despite its name, ``avg_dock_available`` measures bikes."""
    return facts.groupBy("station_id").agg(
        avg("bicycle_available").alias("avg_dock_available")
    )


def avg_bikes_per_station(facts: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Return the average bike count over all facts for each station in the dimension that has at least one."""
    return _with_station_details(avg_bikes_by_station(facts), station_dim)


def _with_station_details(averages: DataFrame, station_dim: DataFrame) -> DataFrame:
    enriched = averages.join(station_dim, col("station_id") == col("id"))
    return enriched.select("name", "code", "address", "avg_dock_available")


def build_standard_reports(
    warehouse: Warehouse, city_names: Sequence[str] = DEFAULT_CITY_NAMES
) -> dict[str, DataFrame]:
    """Build the two standard reports from the warehouse tables.

    Available docks use the date of the latest station snapshot. Average bikes also include rolled-up facts.
    """
    day_facts = warehouse.table(STATION_FACTS).read(
        warehouse.table(STATION_HISTORY).days()[-1:]
    )
    averages = (
        FactRetention(warehouse)
        .mean_bikes()
        .withColumnRenamed("avg_bikes", "avg_dock_available")
    )
    return {
        "docks_available_by_city": docks_available_by_city(
            day_facts, warehouse.table(CITY_DIM).read(), city_names
        ),
        "avg_bikes_per_station": _with_station_details(
            averages, warehouse.table(STATION_DIM).read()
        ),
    }


def get_latest_poll_records(records: DataFrame) -> DataFrame:
    """Return the last record for each code in a feed's latest poll."""
    is_latest_poll = col("fetched_at") == records.agg(F.max("fetched_at")).scalar()
    return latest_per_key(
        records.where(is_latest_poll & isnotnull("code")), ["code"], ["record_id"]
    )


def live_docks_by_city(
    station_feeds: Sequence[DataFrame], city_records: DataFrame
) -> DataFrame:
    """Total stations, free docks and bikes per served city from each feed's latest poll, bypassing the warehouse."""
    cities = get_latest_poll_records(city_records).withColumnRenamed("code", "id")
    city_lookup = history.city_name_lookup(cities)
    stations = union_all(
        history.with_city_code(get_latest_poll_records(feed), city_lookup)
        for feed in station_feeds
    )
    return aggregate_city_availability(stations, cities)


def aggregate_city_availability(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate stations by ``city_code`` and inner join to a city snapshot. Expects one row per station."""
    totals = stations.groupBy(col("city_code").alias("city_id")).agg(
        count("*").alias("n_stations"),
        F.sum("bicycle_docks_available").alias("free_docks"),
        F.sum("bicycle_available").alias("bikes"),
    )
    return (
        cities.where(is_valid_city_code("id"))
        .select(col("id").alias("city_id"), "name")
        .join(totals, "city_id")
    )


def city_capacity(cities: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each city's dock capacity, in total and per 1,000 inhabitants.

    Each input must be a single snapshot. Cities without stations have a capacity of 0.
    """
    station_totals = stations.groupBy(col("city_code").alias("id")).agg(
        count("*").alias("n_stations"), F.sum("capacitty").alias("total_capacity")
    )
    capacity = zeroifnull("total_capacity")
    inhabitants = col("nb_inhabitants")
    return (
        cities.where(is_valid_city_code("id"))
        .join(station_totals, "id", "left")
        .select(
            col("id").alias("city_id"),
            "name",
            inhabitants,
            zeroifnull("n_stations").alias("n_stations"),
            capacity.alias("total_capacity"),
            when(inhabitants > 0, capacity * 1000.0 / inhabitants).alias(
                "capacity_per_1000"
            ),
        )
    )


def availability_rollup(facts: DataFrame) -> DataFrame:
    """Roll up dashboard totals at four levels: 'day' (network, city and day), 'city', 'network' and 'all'.

    The fact grain is station, city and day, so the day level needs no distinct count. The other levels are
    pre-aggregated by station and city so that the rollup does not expand every fact row.
    """
    facts = facts.withColumn("network", network_prefix("station_id"))
    metrics = {
        "n_facts": count("*"),
        "n_empty": count_if(col("bicycle_available") == 0),
        "sum_bikes": F.sum("bicycle_available"),
        "sum_docks": F.sum("bicycle_docks_available"),
    }
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    daily_totals = (
        facts.groupBy("network", "city_id", "created_date")
        .agg(*agg_exprs)
        .withColumns({"rollup_level": lit("day"), "n_stations": col("n_facts")})
    )
    level = (
        when(grouping("network") == 1, "all")
        .when(grouping("city_id") == 1, "network")
        .otherwise("city")
    )
    subtotals = (
        facts.groupBy("network", "city_id", "station_id")
        .agg(*agg_exprs)
        .rollup("network", "city_id")
        .agg(
            level.alias("rollup_level"),
            count_distinct("station_id").alias("n_stations"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
    group_cols = ["rollup_level", "network", "city_id", "created_date"]
    all_levels = daily_totals.unionByName(subtotals, allowMissingColumns=True)
    return all_levels.select(
        *group_cols, "n_facts", "n_stations", "n_empty", "sum_bikes", "sum_docks"
    )


def city_week_over_week(facts: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Compare each city's weekly average bikes per station with the previous calendar week."""
    weekly_stats = (
        facts.where(isnotnull("bicycle_available"))
        .groupBy("city_id", week_start("created_date").alias("week_start"))
        .agg(count("*").alias("n_facts"), avg("bicycle_available").alias("avg_bikes"))
    )
    previous_week_window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        weekly_stats.withColumn(
            "previous_avg", first("avg_bikes").over(previous_week_window)
        )
        .join(city_dim.select(col("id").alias("city_id"), "name"), "city_id", "left")
        .select("city_id", "week_start", "name", "n_facts", "avg_bikes", "previous_avg")
        .withColumn("ratio", try_divide("avg_bikes", "previous_avg"))
    )


def emptiest_stations(
    facts: DataFrame, station_dim: DataFrame, per_city: int = 3
) -> DataFrame:
    """Return the stations in each city with the most empty days, breaking ties by fewest observed days."""
    station_counts = facts.groupBy("city_id", "station_id").agg(
        count("bicycle_available").alias("n_days"),
        count_if(col("bicycle_available") == 0).alias("n_empty"),
    )
    order_by = [desc("n_empty"), "n_days", "station_id"]
    return (
        top_n_per_key(
            station_counts.where(col("n_empty") > 0), ["city_id"], order_by, per_city
        )
        .join(
            station_dim.select(col("id").alias("station_id"), "name"),
            "station_id",
            "left",
        )
        .select("city_id", "place", "station_id", "name", "n_days", "n_empty")
        .withColumn("empty_share", col("n_empty") / col("n_days"))
    )
