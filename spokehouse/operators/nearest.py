"""Exact geospatial k-nearest-neighbour search that avoids all-pairs comparison, even in dense areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, struct

from spokehouse.functions import geo
from spokehouse.operators.keyed import lookup_join, disable_broadcast, top_n_per_key
from spokehouse.scratch import materialize

CELL_CAPACITY = 64
_SUBDIVISION = 4
_FINEST_SIDE_M = 1e-6


def with_valid_point(stations: DataFrame) -> DataFrame:
    """Filter to rows with valid coordinates and add a Cartesian ``point`` column."""
    return stations.where(geo.has_usable_position()).withColumn(
        "point", geo.to_cartesian_point()
    )


def nearest_neighbours(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: int,
    within: Sequence[str] = (),
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Find the ``k`` nearest targets within ``radius_m`` of each origin, breaking ties by smallest id.

    Both inputs need ``id``, ``point`` and the ``within`` columns, which act as extra join keys. Self-matches are
    excluded. The result has the ``within`` columns, ``origin_id``, ``place`` (1-based rank), ``distance_m``,
    ``target_id`` and any other target columns.

    Uses branch and bound over successively finer grids. Each iteration compares an origin with the ``cell_capacity``
    lowest-id targets per cell. The remaining targets are assigned to subcells, and the origin probes only those that
    could still improve its result. If no cell is over capacity, the search is a single join.
    """
    cell_cols = [*within, "cell"]
    origin_cols = [*within, "origin_id"]
    side_m = 2.0 * (radius_m + 1)
    pending = targets.withColumnRenamed("id", "target_id").withColumn(
        "cell", geo.cell_key(col("point"), side_m)
    )
    probes = origins.select(
        *within,
        col("id").alias("origin_id"),
        col("point").alias("origin_point"),
        explode(geo.neighbour_cell_keys(col("point"), side_m)).alias("cell"),
    )
    top_k = None

    def merge_top_k(target_batch: DataFrame) -> DataFrame:
        matches = (
            lookup_join(disable_broadcast(probes), target_batch, cell_cols, "inner")
            .withColumn("distance_m", geo.distance_m(col("origin_point"), col("point")))
            .where(
                (col("distance_m") <= radius_m) & (col("origin_id") != col("target_id"))
            )
            .drop("cell", "origin_point", "point")
        )
        candidates = (
            matches if top_k is None else matches.unionByName(top_k.drop("place"))
        )
        return top_n_per_key(candidates, origin_cols, ["distance_m", "target_id"], k)

    while (
        side_m > _FINEST_SIDE_M
        and (cutoffs := _overfull_cell_cutoffs(pending, cell_cols, cell_capacity))
        is not None
    ):
        with_cutoffs = lookup_join(pending, cutoffs, cell_cols)
        in_batch = isnull("cut_off") | (col("target_id") <= col("cut_off"))
        top_k = materialize(merge_top_k(with_cutoffs.where(in_batch).drop("cut_off")))

        side_m /= _SUBDIVISION
        overflow = (
            with_cutoffs.where(~in_batch)
            .drop("cut_off")
            .withColumn("subcell", geo.cell_key(col("point"), side_m))
        )
        overflow = materialize(overflow)
        kth_neighbours = top_k.where(col("place") == k)
        overfull_cell_probes = lookup_join(probes, cutoffs, cell_cols, "left_semi")
        probes = materialize(
            _candidate_subcells(
                overfull_cell_probes, overflow, kth_neighbours, radius_m, within
            )
        )
        pending = overflow.withColumn("cell", col("subcell")).drop("subcell")
        pending = lookup_join(
            pending, probes.select(*cell_cols).distinct(), cell_cols, "left_semi"
        )
    return merge_top_k(pending)


def _overfull_cell_cutoffs(
    targets: DataFrame, cell_cols: Sequence[str], capacity: int
) -> DataFrame | None:
    """Return each overfull cell with the largest id that fits as ``cut_off``, or ``None`` if no cell is overfull."""
    overfull = materialize(
        targets.groupBy(*cell_cols).count().where(col("count") > capacity)
    )
    if overfull.isEmpty():
        return None
    ranked = top_n_per_key(
        lookup_join(targets, overfull, cell_cols, "left_semi"),
        cell_cols,
        ["target_id"],
        capacity,
    )
    return materialize(
        ranked.where(col("place") == capacity).select(
            *cell_cols, col("target_id").alias("cut_off")
        )
    )


def _candidate_subcells(
    probes: DataFrame,
    overflow: DataFrame,
    kth_neighbours: DataFrame,
    radius_m: int,
    within: Sequence[str],
) -> DataFrame:
    """Build the next iteration's probes, pruning subcells that cannot improve on an origin's current k-th neighbour."""
    subcells = overflow.groupBy(*within, "cell", "subcell").agg(
        geo.bounding_box(col("point")).alias("box"),
        F.min("target_id").alias("target_id"),
    )
    upper_bounds = kth_neighbours.select(
        *within, "origin_id", struct("distance_m", "target_id").alias("to_beat")
    )
    min_distance = geo.box_gap_m(geo.point_box(col("origin_point")), col("box"))
    lower_bound = struct(min_distance.alias("distance_m"), "target_id")
    return (
        lookup_join(disable_broadcast(probes), subcells, [*within, "cell"], "inner")
        .where(min_distance <= radius_m)
        .join(upper_bounds, [*within, "origin_id"], "left")
        .where(isnull("to_beat") | (lower_bound < col("to_beat")))
        .select(*within, "origin_id", "origin_point", col("subcell").alias("cell"))
    )
