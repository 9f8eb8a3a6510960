"""Fuzzy and spatial matching for what exact joins miss: misspelt cities, stations without a city, and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    trim,
    zeroifnull,
)

from spokehouse.functions import geo
from spokehouse.functions.text import normalise_name, is_valid_city_code, name_key
from spokehouse.operators.keyed import lookup_join, disable_broadcast, top_n_per_key
from spokehouse.operators.nearest import with_valid_point, nearest_neighbours
from spokehouse.operators.similarity import similar_names
from spokehouse.plans.history import city_code_mapping
from spokehouse.scratch import materialize
from spokehouse.sources.feeds import NANTES, PARIS, Network


def suggest_city_matches(records: DataFrame, city_history: DataFrame) -> DataFrame:
    """Suggest a city for each ``city_name`` with no exact match, allowing one edit between normalised names.

    Candidates are ranked by lowest edit distance, then latest ``last_seen``, then highest city code.
    """
    mapping = city_code_mapping(city_history).where(isnotnull("city_name"))
    cities = materialize(mapping.withColumn("name", normalise_name("city_name")))
    contract_names = (
        records.select(col("city_name").alias("contract_name")).dropna().distinct()
    )
    unmatched = contract_names.join(
        cities, name_key("contract_name") == name_key("city_name"), "left_anti"
    )
    unmatched = materialize(
        unmatched.withColumn("name", normalise_name("contract_name"))
    )

    latest_first = [desc("last_seen"), desc("city_code")]
    lookup = (
        top_n_per_key(cities, ["name"], latest_first, 1)
        .drop("place")
        .withColumnRenamed("name", "right_name")
    )
    pairs = similar_names(
        unmatched.where(col("name") != ""), cities.where(col("name") != ""), max_edits=1
    )
    best = top_n_per_key(
        lookup_join(pairs, lookup, ["right_name"], "inner"),
        ["left_name"],
        ["edits", *latest_first],
        1,
    )
    suggestions = lookup_join(
        unmatched, best.withColumnRenamed("left_name", "name"), ["name"]
    )
    return suggestions.select("contract_name", "city_code", "city_name", "edits")


def infer_station_city(
    stations: DataFrame, cities: DataFrame, k: int = 5, radius_m: int = 2000
) -> DataFrame:
    """Infer a city code for each station in a snapshot with no known city, by k-nearest-neighbours vote."""
    codes = cities.where(is_valid_city_code("id")).select(
        col("id").alias("city_code"), lit(True).alias("known")
    )
    points = materialize(
        lookup_join(
            with_valid_point(stations).select("id", "point", "city_code"),
            codes,
            ["city_code"],
        )
    )
    matched = points.where("known").drop("known")
    unmatched = points.where(isnull("known"))

    # Each origin has at most ``k`` neighbours, so its votes can safely be collected into an array.
    neighbours = nearest_neighbours(unmatched, matched, k, radius_m).groupBy(
        col("origin_id").alias("id")
    )
    votes = coalesce("votes", array())

    def build_sort_key(code: Column) -> Column:
        n_votes = size(F.filter(votes, lambda vote: vote == code))
        return struct((-n_votes).alias("n"), code.alias("code"))

    top_candidate = array_min(transform(votes, build_sort_key))
    return unmatched.join(
        neighbours.agg(collect_list("city_code").alias("votes")), "id", "left"
    ).select(
        col("id").alias("station_id"),
        top_candidate["code"].alias("inferred_code"),
        zeroifnull(-top_candidate["n"]).alias("n_votes"),
        size(votes).alias("n_voters"),
    )


def duplicate_stations(
    stations: DataFrame,
    first: Network = PARIS,
    second: Network = NANTES,
    radius_m: int = 50,
    max_edits: int = 2,
) -> DataFrame:
    """Find station pairs across two networks that are within ``radius_m`` of each other and have similar names.

    Names are matched within each grid cell before stations are joined, so even dense areas only produce candidate
    pairs with similar names.
    """
    cell_size = 2.0 * (radius_m + 1)
    points = (
        with_valid_point(stations)
        .select("id", "point", trim(name_key("name")).alias("name"))
        .where(col("name") != "")
    )
    points = materialize(points)
    left, right = (
        points.where(col("id").startswith(f"{network.id_prefix}-"))
        for network in (first, second)
    )
    left = left.withColumn(
        "cell", explode(geo.neighbour_cell_keys(col("point"), cell_size))
    )
    right = right.withColumn("cell", geo.cell_key(col("point"), cell_size))

    name_matches = similar_names(left, right, max_edits, within=["cell"])
    left_id = f"{first.feed}_id"
    right_id = f"{second.feed}_id"
    left = disable_broadcast(left).toDF(left_id, "left_point", "left_name", "cell")
    pairs = lookup_join(left, name_matches, ["cell", "left_name"], "inner")
    pairs = pairs.join(
        right.toDF(right_id, "right_point", "right_name", "cell"),
        ["cell", "right_name"],
    )
    distance = geo.distance_m(col("left_point"), col("right_point")).alias("distance_m")
    candidates = pairs.select(
        left_id, right_id, distance, col("edits").alias("name_edits")
    )
    return candidates.where(col("distance_m") <= radius_m)
