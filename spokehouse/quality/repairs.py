"""Propose corrections for current stations with an invalid city code or position, without modifying source data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, lit, lpad, when, zeroifnull

from spokehouse.functions import geo
from spokehouse.functions.text import is_valid_city_code, name_key
from spokehouse.operators.keyed import lookup_join, top_n_per_key, union_all
from spokehouse.operators.snapshots import newest_snapshot
from spokehouse.scratch import materialize

# A municipality code has five characters; spreadsheets and numeric fields drop its leading zero.
CITY_CODE_LENGTH = 5


def repair_city_codes(station_history: DataFrame, cities: DataFrame) -> DataFrame:
    """Propose a valid code for each current station whose city code has no match in the ``cities`` snapshot.

    ``evidence`` names the first strategy that finds a match: 'padded_code' (the code with leading zeros restored),
    'earlier_snapshot' (the latest valid code in the station's history) or 'city_name' (a unique match on city name).
    The proposed code is null if no strategy matches.
    """
    valid_cities = materialize(
        cities.where(is_valid_city_code("id")).select(
            col("id").alias("proposed_code"), "name"
        )
    )
    current = newest_snapshot(station_history).select(
        "id", "city_code", "city_name", "created_date"
    )
    unmatched = materialize(
        lookup_join(
            current, valid_cities.toDF("city_code", "name"), ["city_code"], "left_anti"
        )
    )

    short_codes = unmatched.where(length("city_code") < CITY_CODE_LENGTH)
    unique_names = (
        valid_cities.groupBy(name_key("name").alias("name_key"))
        .agg(
            F.min("proposed_code").alias("proposed_code"), count("*").alias("n_bearers")
        )
        .where(col("n_bearers") == 1)
    )
    code_history = station_history.select(
        "id", col("city_code").alias("proposed_code"), "created_date"
    )
    candidates_by_evidence = {
        "padded_code": short_codes.withColumn(
            "proposed_code", lpad("city_code", CITY_CODE_LENGTH, "0")
        ),
        "earlier_snapshot": code_history.join(unmatched, "id", "left_semi"),
        "city_name": lookup_join(
            unmatched.withColumn("name_key", name_key("city_name")),
            unique_names,
            ["name_key"],
            "inner",
        ),
    }
    candidates = union_all(
        df.select(
            *code_history.columns,
            lit(evidence).alias("evidence"),
            lit(rank).alias("rank"),
        )
        for rank, (evidence, df) in enumerate(candidates_by_evidence.items())
    )
    valid_candidates = lookup_join(
        candidates, valid_cities, ["proposed_code"], "left_semi"
    )
    best_candidates = top_n_per_key(
        valid_candidates, ["id"], ["rank", desc("created_date")], 1
    )
    return unmatched.join(best_candidates, "id", "left").select(
        col("id").alias("station_id"), "city_code", "proposed_code", "evidence"
    )


def repair_positions(station_history: DataFrame, max_shift_m: int = 5000) -> DataFrame:
    """Return current stations with an incorrect position, along with their most frequent valid historical position.

    ``fault`` is 'swapped' if swapping longitude and latitude puts the station within ``max_shift_m`` of that usual
    position, otherwise 'unusable' (missing, out of range or (0, 0)) or 'far_from_usual'. Frequency ties are broken by
    the most recent date. The proposed position is null if the station has never had a valid one.
    """
    position_counts = (
        station_history.where(geo.has_usable_position())
        .groupBy(
            "id",
            col("longitude").alias("usual_longitude"),
            col("latitude").alias("usual_latitude"),
        )
        .agg(count("*").alias("days_there"), F.max("created_date").alias("last_there"))
    )
    usual_positions = top_n_per_key(
        position_counts, ["id"], [desc("days_there"), desc("last_there")], 1
    )
    usual_point = geo.to_cartesian_point("usual_longitude", "usual_latitude")
    is_near_usual, is_near_if_swapped = (
        when(
            geo.has_usable_position(*axes),
            geo.distance_m(geo.to_cartesian_point(*axes), usual_point) <= max_shift_m,
        )
        for axes in (("longitude", "latitude"), ("latitude", "longitude"))
    )
    fault = (
        when(is_near_if_swapped, "swapped")
        .when(is_near_usual.isNull(), "unusable")
        .otherwise("far_from_usual")
    )
    return (
        newest_snapshot(station_history)
        .join(usual_positions, "id", "left")
        .where(~is_near_usual.eqNullSafe(True))
        .select(
            col("id").alias("station_id"),
            fault.alias("fault"),
            "longitude",
            "latitude",
            "usual_longitude",
            "usual_latitude",
            zeroifnull("days_there").alias("days_there"),
        )
    )
