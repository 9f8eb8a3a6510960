"""Approximate aggregations using mergeable, fixed-size sketches. Each task builds its sketches before any shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)

from spokehouse.analytics.intraday import has_plausible_occupancy
from spokehouse.functions.times import day_of, format_snapshot_date, week_start
from spokehouse.schemas import TableSpec

EMPTY_STATION_SKETCHES = TableSpec(
    "empty_station_sketches",
    {
        "city_id": "string",
        "created_date": "date",
        "n_facts": "bigint",
        "stations": "binary",
    },
    key=("city_id", "created_date"),
    day_column="created_date",
)

# 2**14 registers take about 8 KB and give a standard error of 0.8%, so a 5% error is about six standard errors.
_HLL_PRECISION = 14


def build_empty_station_sketches(facts: DataFrame) -> DataFrame:
    """Count the facts with zero bikes and build a HyperLogLog sketch of their stations, per city and day."""
    # Hash the id first, because the sketch ignores empty strings.
    station_sketch = hll_sketch_agg(xxhash64("station_id"), _HLL_PRECISION)
    stockouts = facts.where(col("bicycle_available") == 0)
    return stockouts.groupBy(*EMPTY_STATION_SKETCHES.key).agg(
        count("*").alias("n_facts"), station_sketch.alias("stations")
    )


def estimate_empty_stations_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each city's distinct count of empty stations, weekly and overall ('all')."""
    periods = array(format_snapshot_date(week_start("created_date")), lit("all"))
    return (
        sketches.withColumn("period_label", explode(periods))
        .groupBy("city_id", "period_label")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
        )
    )


def occupancy_quantiles(records: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of occupancy per city. ``records`` must have city codes."""
    counts = records.withColumnsRenamed(
        {"bicycle_available": "bikes", "capacitty": "capacity"}
    )
    occupancies = (
        counts.where(isnotnull("city_code") & has_plausible_occupancy())
        .select(
            "record_id",
            "city_code",
            (col("bikes") / col("capacity")).alias("occupancy"),
        )
        .distinct()
    )
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = percentile_approx(
        "occupancy", list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return occupancies.groupBy("city_code").agg(
        count("*").alias("n_records"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def stockout_hotspots(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every city with at least ``min_share`` of a day's stockout records, and none with under half of that.

    The frequent-items sketch undercounts by less than a quarter of ``min_share``, so the threshold is
    ``0.75 * min_share``. ``records`` must have city codes.
    """
    stockouts = (
        records.where((col("bicycle_available") == 0) & isnotnull("city_code"))
        .select("record_id", day_of("fetched_at").alias("poll_date"), "city_code")
        .distinct()
    )
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    top_cities = call_function(
        "approx_top_k", col("city_code"), lit(k), lit(max_items_tracked)
    )
    return (
        stockouts.groupBy("poll_date")
        .agg(top_cities.alias("cities"), count("*").alias("n_total"))
        .select(
            "poll_date",
            inline("cities").alias("city_code", "approx_records"),
            "n_total",
        )
        .where(col("approx_records") >= col("n_total") * min_share * 0.75)
    )
