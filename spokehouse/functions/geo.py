"""Geospatial helpers for coordinates, distances and grid cells.

Coordinates are converted to 3D Cartesian points, in metres from the centre of a spherical Earth. A cubic grid over
these points has a uniform cell size and needs no special handling at the poles or the antimeridian.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
    xxhash64,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def _build_xyz_struct(coordinate_fn: Callable[[str], Column]) -> Column:
    return struct(*(coordinate_fn(axis).alias(axis) for axis in AXES))


def has_usable_position(
    longitude_column: str = "longitude", latitude_column: str = "latitude"
) -> Column:
    """Check whether a row's coordinates are in range and not (0, 0), the feeds' sentinel for "unknown"."""
    longitude = col(longitude_column)
    latitude = col(latitude_column)
    return (
        longitude.between(-180, 180)
        & latitude.between(-90, 90)
        & ((longitude != 0) | (latitude != 0))
    )


def to_cartesian_point(
    longitude_column: str = "longitude", latitude_column: str = "latitude"
) -> Column:
    """Convert a row's longitude and latitude to a 3D Cartesian point."""
    longitude, latitude = (
        radians(col(name).cast("double"))
        for name in (longitude_column, latitude_column)
    )
    unit_vector = {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }
    return _build_xyz_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_M)


def _chord_to_arc_m(delta_fn: Callable[[str], Column]) -> Column:
    dx, dy, dz = map(delta_fn, AXES)
    half_angle = asin(
        least(sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M), lit(1.0))
    )
    return floor(half_angle * (2 * EARTH_RADIUS_M) + 0.5).cast("int")


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle (haversine) distance between two points, rounded to the nearest metre."""
    return _chord_to_arc_m(lambda axis: point_a[axis] - point_b[axis])


def bounding_box(point: Column) -> Column:
    """Aggregate a group's points into their axis-aligned bounding box."""
    low = _build_xyz_struct(lambda axis: F.min(point[axis]))
    high = _build_xyz_struct(lambda axis: F.max(point[axis]))
    return struct(low.alias("low"), high.alias("high"))


def point_box(point: Column) -> Column:
    return struct(point.alias("low"), point.alias("high"))


def box_gap_m(box_a: Column, box_b: Column) -> Column:
    """Return a lower bound on :func:`distance_m` between any point in ``box_a`` and any point in ``box_b``."""
    return _chord_to_arc_m(
        lambda axis: greatest(
            box_a["low"][axis] - box_b["high"][axis],
            box_b["low"][axis] - box_a["high"][axis],
            lit(0.0),
        )
    )


def grid_cell(point: Column, cell_size_m: float) -> Column:
    """Return the indices of the cubic grid cell that contains a point."""
    return _build_xyz_struct(lambda axis: floor(point[axis] / cell_size_m))


def cell_key(point: Column, cell_size_m: float) -> Column:
    """Hash a point's :func:`grid_cell` into a cheaper join key. Collisions only add extra candidates."""
    return xxhash64(*(floor(point[axis] / cell_size_m) for axis in AXES))


def neighbour_cell_keys(point: Column, cell_size_m: float) -> Column:
    """Return the keys of the eight cells that together cover everything within ``cell_size_m / 2`` of a point."""
    min_indices = (floor(point[axis] / cell_size_m - 0.5) for axis in AXES)
    return array_distinct(
        array(
            *(
                xxhash64(*cell)
                for cell in product(*((low, low + 1) for low in min_indices))
            )
        )
    )


def hilbert_index(bits: int = 24) -> Column:
    """Return the Hilbert curve index of a row's ``longitude`` and ``latitude``. Nearby indices are spatially close."""
    max_coord = 2**bits - 1
    x, y = (
        floor((col(name).cast("double") + 180) / 360 * max_coord)
        for name in ("longitude", "latitude")
    )

    def build_state(x: Column, y: Column, index: Column) -> Column:
        return struct(x.alias("x"), y.alias("y"), index.cast("bigint").alias("index"))

    def encode_quadrant(state: Column, bit_mask: Column) -> Column:
        """Append the quadrant number to the index and transform the coordinates to that quadrant's orientation."""
        is_east = state["x"].bitwiseAND(bit_mask) > 0
        is_north = state["y"].bitwiseAND(bit_mask) > 0
        index = state["index"] * 4
        return (
            when(
                is_north,
                build_state(
                    state["x"], state["y"], index + when(is_east, 2).otherwise(1)
                ),
            )
            .when(
                is_east,
                build_state(max_coord - state["y"], max_coord - state["x"], index + 3),
            )
            .otherwise(build_state(state["y"], state["x"], index))
        )

    bit_masks = lit([2**bit for bit in reversed(range(bits))])
    return aggregate(bit_masks, build_state(x, y, lit(0)), encode_quadrant)["index"]
