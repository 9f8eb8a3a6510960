"""Geospatial station analytics: nearest neighbours, service areas and identity resolution across id changes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    floor,
    inline,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from spokehouse.analytics.intraday import (
    has_plausible_occupancy,
    build_reading_timelines,
)
from spokehouse.functions import geo
from spokehouse.functions.text import is_valid_city_code
from spokehouse.functions.times import day_of, week_start
from spokehouse.operators.graphs import connected_components, find_tree_roots
from spokehouse.operators.keyed import lookup_join, disable_broadcast
from spokehouse.operators.nearest import with_valid_point, nearest_neighbours
from spokehouse.operators.skew import repartition_by_row_count
from spokehouse.plans.history import join_same_day_station
from spokehouse.scratch import materialize


def nearest_stations(
    stations: DataFrame, k: int = 3, radius_m: int = 1000
) -> DataFrame:
    """Find the ``k`` nearest neighbours within ``radius_m`` of each station in a snapshot."""
    points = materialize(with_valid_point(stations).select("id", "point"))
    return nearest_neighbours(points, points, k, radius_m).select(
        col("origin_id").alias("station_id"),
        "place",
        col("target_id").alias("neighbour_id"),
        "distance_m",
    )


def nearest_available_bike(
    statement_history: DataFrame, station_history: DataFrame, radius_m: int = 1000
) -> DataFrame:
    """Find the nearest station with a bike for each day a station was empty; nulls if none is within ``radius_m``."""
    station_days = with_valid_point(
        join_same_day_station(statement_history, station_history)
    ).select(
        col("station_id").alias("id"),
        "created_date",
        "point",
        col("bicycle_available").alias("alternative_bikes"),
    )
    station_days = materialize(station_days.where(col("alternative_bikes") >= 0))
    empty_stations = station_days.where(col("alternative_bikes") == 0)
    stocked_stations = station_days.where(col("alternative_bikes") > 0)
    alternatives = nearest_neighbours(
        empty_stations, stocked_stations, 1, radius_m, within=["created_date"]
    )
    return (
        empty_stations.select(col("id").alias("origin_id"), "created_date")
        .join(alternatives, ["origin_id", "created_date"], "left")
        .withColumnsRenamed({"origin_id": "station_id", "target_id": "alternative_id"})
        .select(
            "station_id",
            "created_date",
            "alternative_id",
            "distance_m",
            "alternative_bikes",
        )
    )


def availability_grid(
    statement_history: DataFrame,
    station_history: DataFrame,
    cells_per_degree: int = 128,
) -> DataFrame:
    """Compute average bikes and the stock-out rate per grid cell, using each station's location on each day."""
    bikes = col("bicycle_available")
    cell_cols = [
        floor(col(coordinate_col).cast("double") * cells_per_degree)
        .cast("int")
        .alias(name)
        for name, coordinate_col in (("cell_x", "longitude"), ("cell_y", "latitude"))
    ]
    return (
        join_same_day_station(statement_history, station_history)
        .where(bikes.isNotNull() & geo.has_usable_position())
        .groupBy(*cell_cols)
        .agg(
            count_distinct("station_id").alias("n_stations"),
            count("*").alias("n_statements"),
            avg(bikes).alias("avg_bikes"),
            avg((bikes == 0).cast("int")).alias("empty_share"),
        )
    )


def build_map_features(stations: DataFrame, statements: DataFrame) -> DataFrame:
    """Return a snapshot's stations with valid coordinates and city codes, plus bikes from a statement snapshot."""
    valid_stations = stations.where(
        geo.has_usable_position() & is_valid_city_code("city_code")
    )
    bike_counts = statements.select(
        "station_id", col("bicycle_available").alias("bikes")
    )
    features = valid_stations.withColumnRenamed("id", "station_id").join(
        bike_counts, "station_id", "left"
    )
    return features.select(
        "city_code", "station_id", "name", "bikes", "longitude", "latitude"
    )


def assign_service_areas(stations: DataFrame, max_distance_m: int = 300) -> DataFrame:
    """Cluster a snapshot's stations into connected components, linking stations at most ``max_distance_m`` apart.

    Grid cells are sized so that all stations within a cell are linked. The graph can therefore use cells as nodes,
    which keeps node degree bounded regardless of station density.
    """
    cell_size_m = max_distance_m / math.sqrt(3)
    points = with_valid_point(stations).select(
        "id",
        "point",
        "capacitty",
        geo.grid_cell(col("point"), cell_size_m).alias("cell"),
    )
    points = materialize(points)
    cells = materialize(
        points.groupBy("cell").agg(
            F.min("id").alias("node"),
            min_by("point", "id").alias("sample"),
            geo.bounding_box(col("point")).alias("box"),
            count("*").alias("n_stations"),
            F.sum("capacitty").alias("capacity"),
        )
    )
    components = connected_components(
        _find_connected_cell_pairs(points, cells, max_distance_m)
    )
    labelled_cells = cells.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    areas = labelled_cells.groupBy("component").agg(
        F.min("node").alias("area_id"),
        F.sum("n_stations").alias("area_stations"),
        zeroifnull(F.sum("capacity")).alias("area_capacity"),
    )
    cell_to_area = lookup_join(
        labelled_cells.select("cell", "component"), areas, ["component"], "inner"
    )
    return lookup_join(points, cell_to_area, ["cell"], "inner").select(
        col("id").alias("station_id"), "area_id", "area_stations", "area_capacity"
    )


def _find_connected_cell_pairs(
    points: DataFrame, cells: DataFrame, max_distance_m: int
) -> DataFrame:
    """Return edges ``(a, b)``, as ``node`` ids, between cells with a station pair at most ``max_distance_m`` apart."""
    # An edge spans at most two cells per axis, so a block size of four cells captures all candidate pairs.
    cell_summary = struct("node", "cell", "sample", "box")
    left = cells.select(
        cell_summary.alias("first"),
        explode(geo.neighbour_cell_keys(col("cell"), 4)).alias("block"),
    )
    right = cells.select(
        cell_summary.alias("second"), geo.cell_key(col("cell"), 4).alias("block")
    )
    candidates = materialize(
        disable_broadcast(left)
        .join(right, "block")
        .where(col("first.node") < col("second.node"))
        .where(geo.box_gap_m(col("first.box"), col("second.box")) <= max_distance_m)
        .select(
            col("first.node").alias("a"),
            col("second.node").alias("b"),
            col("first.cell").alias("cell"),
            col("second.cell").alias("other_cell"),
            (
                geo.distance_m(col("first.sample"), col("second.sample"))
                <= max_distance_m
            ).alias("proven"),
        )
    )
    # If the sample stations are too far apart, fall back to a nearest-neighbour search between the two cells.
    unconfirmed_pairs = candidates.where(~col("proven"))
    origins = lookup_join(points, unconfirmed_pairs, ["cell"], "inner")
    targets = lookup_join(
        points,
        unconfirmed_pairs.withColumn("cell", col("other_cell")),
        ["cell"],
        "inner",
    )
    matches = nearest_neighbours(
        origins,
        targets.select("a", "b", "id", "point"),
        1,
        max_distance_m,
        within=["a", "b"],
    )
    return (
        candidates.where("proven")
        .select("a", "b")
        .union(matches.select("a", "b").distinct())
    )


def resolve_station_identities(
    station_history: DataFrame, max_gap_days: int = 7
) -> DataFrame:
    """Resolve renumbered stations to the original station id at their site.

    A predecessor is a station last seen at exactly the new station's first coordinates, 1 to ``max_gap_days`` days
    before it appeared. If several match, the most recently seen is chosen, with ties broken by smallest id.
    """
    first_last_seen = materialize(
        station_history.groupBy("id").agg(
            *(
                struct(
                    agg_fn("created_date", "created_date").alias("day"),
                    agg_fn("longitude", "created_date").alias("longitude"),
                    agg_fn("latitude", "created_date").alias("latitude"),
                ).alias(name)
                for name, agg_fn in (("first", min_by), ("last", max_by))
            )
        )
    )
    join_keys = ["longitude", "latitude", "day"]
    closures = first_last_seen.select("id", "last.*").where(geo.has_usable_position())
    # Explode each closure over the following days, then keep the best candidate per site and day.
    predecessor_candidates = (
        closures.withColumn("gap", explode(sequence(lit(1), lit(max_gap_days))))
        .withColumn("day", date_add("day", "gap"))
        .where(col("day") <= first_last_seen.agg(F.max("first.day")).scalar())
        .groupBy(*join_keys)
        .agg(F.min(struct("gap", "id"))["id"].alias("parent"))
    )
    openings = first_last_seen.select(col("id").alias("node"), "first.*")
    edges = materialize(
        lookup_join(openings, predecessor_candidates, join_keys, "inner").select(
            "node", "parent"
        )
    )
    return openings.join(
        edges.join(find_tree_roots(edges), "node"), "node", "left"
    ).select(
        col("node").alias("station_id"),
        col("parent").alias("predecessor_id"),
        coalesce("root", "node").alias("site_id"),
        zeroifnull("depth").alias("generation"),
    )


def neighbour_correlation(
    stations: DataFrame, records: DataFrame, radius_m: int = 500, min_hours: int = 24
) -> DataFrame:
    """Correlate hourly bike counts for each pair of stations in a snapshot at most ``radius_m`` apart.

    Each clock hour uses the station's last plausible reading. A pair needs at least ``min_hours`` overlapping hours.
    Of those, ``n_one_empty`` counts the hours with exactly one station empty, when riders could have been redirected,
    and ``n_both_empty`` the hours with both empty. ``correlation`` is the Pearson coefficient, computed from exact
    sums; it is null if either series is constant.

    Values are packed into one array per station and week, so the join yields one row per pair per week, not per hour.
    """
    valid_readings = (
        build_reading_timelines(records, "bikes", "capacity")
        .where(has_plausible_occupancy())
        .rows()
    )
    day = day_of("fetched_at")
    hourly = valid_readings.groupBy(
        "station_id",
        week_start(day).alias("week"),
        (weekday(day) * 24 + F.hour("fetched_at")).alias("hour"),
    ).agg(max_by("bikes", "fetched_at").alias("bikes"))
    bikes_by_hour = map_from_entries(collect_list(struct("hour", "bikes"))).alias(
        "by_hour"
    )
    hourly_array = transform(
        sequence(lit(0), lit(7 * 24 - 1)), lambda hour: col("by_hour")[hour]
    )
    weekly_series = materialize(
        hourly.groupBy("station_id", "week")
        .agg(bikes_by_hour)
        .withColumn("by_hour", hourly_array)
    )

    paired_series = _join_weekly_series(
        materialize(_find_pairs_within_radius(stations, radius_m)), weekly_series
    )
    overlapping_hours = paired_series.select(
        "station_a", "station_b", "distance_m", inline(arrays_zip("a", "b"))
    ).dropna()
    a = col("a").cast("bigint")
    b = col("b").cast("bigint")

    def scaled_covariance(x: Column, y: Column) -> Column:
        sum_xy = F.sum((x * y).cast("decimal(19,0)"))
        sum_x = F.sum(x).cast("decimal(19,0)")
        sum_y = F.sum(y)
        return (sum_xy * count("*") - sum_x * sum_y).cast("double")

    pearson = try_divide(
        scaled_covariance(a, b), sqrt(scaled_covariance(a, a) * scaled_covariance(b, b))
    )
    pair_stats = overlapping_hours.groupBy("station_a", "station_b", "distance_m").agg(
        count("*").alias("n_hours"),
        count_if((a == 0) != (b == 0)).alias("n_one_empty"),
        count_if((a == 0) & (b == 0)).alias("n_both_empty"),
        when(F.abs(pearson) < 1e-12, 0.0).otherwise(pearson).alias("correlation"),
    )
    return pair_stats.where(col("n_hours") >= min_hours)


def _join_weekly_series(pairs: DataFrame, weekly_series: DataFrame) -> DataFrame:
    """Return one row per station pair and shared ``week``, with the two series as ``a`` and ``b``.

    The arrays compress well in a shuffle but not in a sort, so join partitions are sized by the maximum row count.
    """
    n_station_weeks, n_weeks = weekly_series.agg(
        count("*"), count_distinct("week")
    ).first()
    max_rows = max(n_station_weeks, pairs.count() * n_weeks)

    def repartition_and_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return repartition_by_row_count(left, join_keys, max_rows).join(
            disable_broadcast(repartition_by_row_count(right, join_keys, max_rows)),
            join_keys,
        )

    pairs_with_b = repartition_and_join(
        pairs, weekly_series.toDF("station_b", "week", "b"), ["station_b"]
    )
    return repartition_and_join(
        pairs_with_b,
        weekly_series.toDF("station_a", "week", "a"),
        ["station_a", "week"],
    )


def _find_pairs_within_radius(stations: DataFrame, radius_m: int) -> DataFrame:
    """Find station pairs within ``radius_m``, with the smaller id as ``station_a``. Spark splits skewed cells."""
    cell_size_m = 2.0 * (radius_m + 1)
    point = col("point")
    origins = with_valid_point(stations).select(
        col("id").alias("station_a"), point.alias("origin")
    )
    probes = origins.withColumn(
        "cell", explode(geo.neighbour_cell_keys(col("origin"), cell_size_m))
    )
    targets = with_valid_point(stations).select(
        col("id").alias("station_b"),
        point,
        geo.cell_key(point, cell_size_m).alias("cell"),
    )
    return (
        lookup_join(disable_broadcast(probes), targets, ["cell"], "inner")
        .select(
            "station_a",
            "station_b",
            geo.distance_m(col("origin"), point).alias("distance_m"),
        )
        .where((col("station_a") < col("station_b")) & (col("distance_m") <= radius_m))
    )
