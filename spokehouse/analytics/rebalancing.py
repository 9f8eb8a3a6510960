"""Station rebalancing: target bike counts within each city and the truck tours that achieve them."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from spokehouse.functions import geo
from spokehouse.functions.arrays import evaluate_once
from spokehouse.functions.text import is_valid_city_code
from spokehouse.operators.graphs import connected_components
from spokehouse.operators.keyed import lookup_join, repartition_across_cores
from spokehouse.operators.nearest import with_valid_point
from spokehouse.operators.running import with_rank, with_preceding_sum
from spokehouse.scratch import materialize

_STOP_FIELDS = ("station_id", "bikes_loaded", "on_board", "leg_m")


def get_station_inventory(stations: DataFrame, statements: DataFrame) -> DataFrame:
    """Return the stations in a snapshot with a valid city code, positive capacity and a non-negative bike count."""
    return (
        stations.withColumnRenamed("id", "station_id")
        .join(
            statements.select("station_id", col("bicycle_available").alias("bikes")),
            "station_id",
        )
        .where(
            is_valid_city_code("city_code")
            & (col("capacitty") > 0)
            & (col("bikes") >= 0)
        )
        .select(
            "station_id", "city_code", "bikes", "capacitty", "longitude", "latitude"
        )
    )


def with_rebalancing_targets(inventory: DataFrame) -> DataFrame:
    """Add ``target_bikes`` and ``to_add`` by allocating each city's bikes in proportion to capacity.

    Uses the largest remainder method with exact arithmetic, so ``to_add`` sums to 0 in every city. Ties go to the
    smaller station id.
    """
    inventory = materialize(inventory)
    totals = inventory.groupBy("city_code").agg(
        F.sum("bikes").alias("city_bikes"), F.sum("capacitty").alias("city_docks")
    )
    quotas = (
        lookup_join(inventory, totals, ["city_code"], "inner")
        .withColumn("share", col("city_bikes").cast("decimal(20,0)") * col("capacitty"))
        .select(
            *inventory.columns,
            expr("share div city_docks").alias("whole"),
            (col("share") % col("city_docks")).cast("bigint").alias("remainder"),
        )
    )
    ranked = with_rank(
        quotas, ["city_code"], [desc("remainder"), "station_id"], "claim"
    )
    unallocated = quotas.groupBy("city_code").agg(
        F.sum(col("bikes") - col("whole")).alias("spare")
    )
    target = col("whole") + (col("claim") <= col("spare")).cast("int")
    return lookup_join(ranked, unallocated, ["city_code"], "inner").select(
        *inventory.columns,
        target.alias("target_bikes"),
        (target - col("bikes")).alias("to_add"),
    )


def rebalancing_needs(inventory: DataFrame) -> DataFrame:
    """Compute the bikes to add at each station (negative to remove) to equalise occupancy within its city."""
    return with_rebalancing_targets(inventory.drop("longitude", "latitude")).drop(
        "capacitty"
    )


def rebalancing_routes(
    inventory: DataFrame,
    truck_capacity: int = 20,
    reach_m: int = 10_000,
    max_docks: int = 10_000,
) -> DataFrame:
    """Plan truck tours for each city's :func:`rebalancing_needs`, with one row per stop and per unserved station.

    Each city is split into *areas* such that stations within ``reach_m`` of each other share an area. An area is
    identified by its smallest station id. Within it, surpluses and deficits are sorted separately along a Hilbert curve
    to preserve spatial locality, and tour n moves the n-th truckload of surplus to the n-th truckload of deficit. Each
    tour is therefore balanced, fits the truck and has at most twice ``truck_capacity`` stops, regardless of city size.
    ``bikes_loaded`` is negative at a drop-off, ``on_board`` is the load on leaving the stop, and ``leg_m`` is the
    distance from the previous stop.

    A station that is not fully served gets a row with a null tour, the ``bikes_unmet`` still to add and a ``reason``:
    'no_position', 'no_partner_in_reach' (no matching surplus or deficit remains in its area) or 'implausible_counts'
    (over ``max_docks`` docks, or over two bikes per dock). Implausible counts are also excluded from the allocation.
    """
    inventory = materialize(inventory)
    is_plausible = (col("capacitty") <= max_docks) & (
        col("bikes") / 2 <= col("capacitty")
    )
    targets = materialize(with_rebalancing_targets(inventory.where(is_plausible)))
    imbalanced = _with_area(with_valid_point(targets), reach_m).where(
        col("to_add") != 0
    )
    imbalanced = materialize(
        imbalanced.withColumns(
            {"is_pickup": col("to_add") < 0, "on_curve": geo.hilbert_index()}
        )
    )

    quantity = F.abs("to_add")
    start = col("start")
    end = col("end")
    tour = col("tour")
    movable = least(
        *(
            F.sum(when(col("is_pickup") == is_pickup, quantity).otherwise(0))
            for is_pickup in (True, False)
        )
    )
    bike_ranges = with_preceding_sum(
        imbalanced,
        ["area_id", "is_pickup"],
        ["on_curve", "station_id"],
        quantity,
        "start",
    )
    bike_ranges = lookup_join(
        bike_ranges,
        imbalanced.groupBy("area_id").agg(movable.alias("movable")),
        ["area_id"],
    )
    bike_ranges = materialize(
        bike_ranges.withColumn(
            "end", greatest(start, least(start + quantity, "movable"))
        )
    )

    tour_numbers = sequence(
        floor(start / truck_capacity) + 1, ceil(end / truck_capacity)
    )
    bikes_moved = least(end, tour * truck_capacity) - greatest(
        start, (tour - 1) * truck_capacity
    )
    load_sign = when(col("is_pickup"), 1).otherwise(-1)
    stop = struct(
        "station_id",
        "point",
        (bikes_moved * load_sign).cast("int").alias("bikes_loaded"),
    )
    stops = (
        repartition_across_cores(
            bike_ranges.where(end > start).withColumn("tour", explode(tour_numbers)),
            ["area_id", "tour"],
        )
        .groupBy("city_code", "area_id", "tour")
        .agg(collect_list(stop).alias("stops"))
        .select(
            "*",
            posexplode(_nearest_neighbour_route(col("stops"))).alias("stop", "visit"),
        )
        .withColumn("stop", col("stop") + 1)
        .select(
            "city_code",
            "area_id",
            "tour",
            "stop",
            *(f"visit.{name}" for name in _STOP_FIELDS),
        )
    )

    def build_unserved_rows(
        stations: DataFrame, unmet: Column, reason: str
    ) -> DataFrame:
        key_columns = [
            name
            for name in ("city_code", "area_id", "station_id")
            if name in stations.columns
        ]
        rows = stations.select(
            *key_columns,
            unmet.cast("bigint").alias("bikes_unmet"),
            lit(reason).alias("reason"),
        )
        return rows.where(~col("bikes_unmet").eqNullSafe(0))

    for rows in (
        build_unserved_rows(
            bike_ranges,
            col("to_add") + (end - start) * load_sign,
            "no_partner_in_reach",
        ),
        build_unserved_rows(
            targets.where(~geo.has_usable_position().eqNullSafe(True)),
            col("to_add"),
            "no_position",
        ),
        build_unserved_rows(
            inventory.where(~is_plausible), lit(None), "implausible_counts"
        ),
    ):
        stops = stops.unionByName(rows, allowMissingColumns=True)
    return stops


def _with_area(stations: DataFrame, reach_m: int) -> DataFrame:
    """Add ``area_id``, which labels each city's connected components of adjacent grid cells of size ``reach_m``."""
    with_nodes = stations.withColumn(
        "node", struct("city_code", geo.grid_cell(col("point"), reach_m).alias("cell"))
    )
    cells = materialize(
        with_nodes.groupBy("node").agg(F.min("station_id").alias("area_id"))
    )
    node = col("node")

    def shift_node(offset: Column) -> Column:
        cell = struct(
            *(
                (node["cell"][axis] + offset[index]).alias(axis)
                for index, axis in enumerate(geo.AXES)
            )
        )
        return node.withField("cell", cell)

    forward_offsets = lit(
        [list(offset) for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)]
    )
    candidate_edges = cells.select(
        node.alias("a"), explode(transform(forward_offsets, shift_node)).alias("b")
    )
    edges = candidate_edges.join(cells.select(node.alias("b")), "b", "left_semi")
    labelled = cells.join(connected_components(edges), "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", node))
    areas = labelled.groupBy("component").agg(F.min("area_id").alias("area_id"))
    return lookup_join(
        with_nodes,
        lookup_join(labelled.drop("area_id"), areas, ["component"]),
        ["node"],
    ).drop("node", "component")


def _nearest_neighbour_route(stops: Column) -> Column:
    """Order a tour's stops with the nearest-neighbour heuristic, keeping the truck's load non-negative.

    Tries every pickup as the first stop and returns the shortest resulting route.
    """

    def build_visit(stop: Column, on_board: Column, leg_m: Column) -> Column:
        stop_fields = (
            stop[name].alias(name) for name in ("station_id", "point", "bikes_loaded")
        )
        return struct(
            leg_m.alias("leg_m"),
            *stop_fields,
            (on_board + stop["bikes_loaded"]).alias("on_board"),
        )

    def append_nearest_stop(route: Column, _: Column) -> Column:
        current = element_at(route, -1)
        feasible_stops = F.filter(
            stops,
            lambda stop: (current["on_board"] + stop["bikes_loaded"] >= 0)
            & ~array_contains(route["station_id"], stop["station_id"]),
        )
        candidates = transform(
            feasible_stops,
            lambda stop: build_visit(
                stop,
                current["on_board"],
                geo.distance_m(current["point"], stop["point"]),
            ),
        )
        return array_append(route, array_min(candidates))

    def build_route_with_length(first_stop: Column) -> Column:
        route = aggregate(
            F.slice(stops, 2, size(stops)),
            array(build_visit(first_stop, lit(0), lit(0))),
            append_nearest_stop,
        )
        return evaluate_once(
            route,
            lambda visits: struct(
                aggregate(
                    visits["leg_m"], lit(0), lambda total, leg: total + leg
                ).alias("length"),
                visits.alias("visits"),
            ),
        )

    pickups = F.filter(stops, lambda stop: stop["bikes_loaded"] > 0)
    return array_min(transform(pickups, build_route_with_length))["visits"]
