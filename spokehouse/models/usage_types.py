"""K-means clustering of stations by weekday occupancy profile.

Clusters are initialised by bucketing stations on their peak occupancy hour, so the result is deterministic and never
worse than that heuristic. MLlib's estimator does not accept initial assignments, so each iteration is implemented as
one aggregation, and only the centroids are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from spokehouse.analytics.intraday import (
    has_plausible_occupancy,
    build_reading_timelines,
)
from spokehouse.functions.times import is_weekend
from spokehouse.scratch import materialize

_HOURS_PER_DAY = 24
# Maximum fraction of stations that may still change cluster at convergence and at the iteration limit, respectively.
_SETTLED_SHARE, _TOLERATED_SHARE = 0.002, 0.05

Means = dict[int, list[float]]


def occupancy_profiles(records: DataFrame, min_hours: int = 12) -> DataFrame:
    """Compute each station's mean-centred hourly weekday occupancy as ``shape``. Hours without readings are 0."""
    weekdays = build_reading_timelines(
        records.where(~is_weekend("fetched_at")), "bikes", "capacity"
    ).where(has_plausible_occupancy())
    by_hour = map_from_entries(collect_list(struct("hour", "occupancy")))
    hours = lit(list(range(_HOURS_PER_DAY)))
    profile = transform(
        hours, lambda hour: zeroifnull(col("by_hour")[hour] - col("level"))
    )
    return (
        weekdays.rows()
        .groupBy("station_id", F.hour("fetched_at").alias("hour"))
        .agg(avg(col("bikes") / col("capacity")).alias("occupancy"))
        .groupBy("station_id")
        .agg(by_hour.alias("by_hour"), avg("occupancy").alias("level"))
        .select("station_id", size("by_hour").alias("n_hours"), profile.alias("shape"))
        .where(col("n_hours") >= min_hours)
    )


def cluster_stations_by_usage(
    records: DataFrame, n_clusters: int = 4, max_passes: int = 100
) -> DataFrame:
    """Return each station's ``cluster_id`` and the Euclidean ``distance`` from its profile to the centroid.

    Raises ``RuntimeError`` if over 5% of stations are closer to another centroid after ``max_passes`` iterations.
    """
    profiles = materialize(occupancy_profiles(records))
    peak_hour = array_position("shape", array_max("shape")) - 1
    cluster = floor(peak_hour * n_clusters / _HOURS_PER_DAY).cast("int")
    centroids, _ = _summarise_clusters(profiles, cluster, cluster)

    for _ in range(max_passes if centroids else 0):
        previous = cluster
        cluster = _nearest_centroid(
            _seed_empty_clusters(profiles, centroids, n_clusters)
        )["cluster"]
        centroids, reassigned_share = _summarise_clusters(profiles, cluster, previous)
        if reassigned_share <= _SETTLED_SHARE:
            break
    else:
        if (
            centroids
            and (
                misassigned_share := _summarise_clusters(
                    profiles, _nearest_centroid(centroids)["cluster"], cluster
                )[1]
            )
            > _TOLERATED_SHARE
        ):
            raise RuntimeError(
                f"after {max_passes} passes, {misassigned_share:.1%} of the stations have not settled"
            )

    distance = lit(None).cast("double")
    for cluster_id, centroid in centroids.items():
        distance = when(
            col("cluster_id") == cluster_id, sqrt(_squared_distance(centroid))
        ).otherwise(distance)
    assigned = profiles.withColumn("cluster_id", cluster)
    return assigned.select(
        "station_id", "n_hours", "cluster_id", distance.alias("distance")
    )


def _summarise_clusters(
    profiles: DataFrame, cluster: Column, previous: Column
) -> tuple[Means, float]:
    """Return the centroid of each cluster and the fraction of stations that changed cluster."""
    hourly_means = ", ".join(f"avg(shape[{hour}])" for hour in range(_HOURS_PER_DAY))
    clusters = (
        profiles.withColumns({"cluster": cluster, "previous": previous})
        .groupBy("cluster")
        .agg(
            expr(f"array({hourly_means})").alias("mean"),
            count("*").alias("n_stations"),
            count_if(col("cluster") != col("previous")).alias("n_moved"),
        )
        .collect()
    )
    reassigned_share = sum(row.n_moved for row in clusters) / max(
        sum(row.n_stations for row in clusters), 1
    )
    return {row.cluster: row.mean for row in clusters}, reassigned_share


def _seed_empty_clusters(
    profiles: DataFrame, centroids: Means, n_clusters: int
) -> Means:
    """Seed each empty cluster with the profile farthest from its nearest centroid."""
    centroids = dict(centroids)
    for cluster_id in sorted(set(range(n_clusters)) - set(centroids)):
        centroids[cluster_id] = profiles.orderBy(
            desc(_nearest_centroid(centroids)["distance"]), "station_id"
        ).first()["shape"]
    return centroids


def _squared_distance(centroid: list[float]) -> Column:
    literals = ", ".join(f"{value!r}D" for value in centroid)
    return expr(
        f"aggregate(zip_with(shape, array({literals}), (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap)"
    )


def _nearest_centroid(centroids: Means) -> Column:
    candidates = (
        struct(
            _squared_distance(centroid).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in centroids.items()
    )
    return array_min(array(*candidates))
