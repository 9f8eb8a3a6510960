"""Compare spatial jobs and name matching with brute force, covering dense clusters, poles and the antimeridian."""

import json
import random
import re
import unicodedata

import pytest
from pyspark.sql.functions import col

from spokehouse.analytics import geography
from spokehouse.functions import geo
from spokehouse.operators.nearest import with_valid_point, nearest_neighbours
from spokehouse.operators.skew import HOT_KEY_ROWS, TASK_ROWS
from spokehouse.quality import matching
from spokehouse.schemas import CITY_HISTORY
from spokehouse.sources.geojson import read_city_maps, write_city_maps
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    day,
    edit_distance,
    make_df,
    haversine_m,
    settings,
    make_station_df,
)

INVALID_POSITION_STATIONS = [
    {
        "id": f"PARIS-unusable-{index}",
        "name": "gare",
        "longitude": longitude,
        "latitude": latitude,
    }
    for index, (longitude, latitude) in enumerate(
        [(0, 0), (None, 48), (2, 91), (float("nan"), 48), (181, 0)]
    )
]


@pytest.fixture(scope="module")
def stations():
    rng = random.Random(6)

    def make_cluster(size, longitude, latitude, spread):
        return [
            (
                (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
                min(latitude + rng.uniform(-spread, spread), 90),
            )
            for _ in range(size)
        ]

    coordinates = [
        *make_cluster(150, 2.35, 48.85, 0),
        *make_cluster(100, 2.3541, 48.85, 0.00002),
        *make_cluster(100, 2.36, 48.85, 0.002),
        *make_cluster(150, 2.35, 48.85, 0.025),
        *make_cluster(25, 180, 0, 0.006),
        *[(rng.uniform(-180, 180), rng.uniform(89.99, 90)) for _ in range(25)],
    ]
    names = ["Gare", " gare ", "Gares", "Garé du", "Mairie", "", " ", None]
    return [
        {
            "id": f"{rng.choice(['PARIS', 'NANTES', 'OTHER'])}-{code}",
            "name": rng.choice([rng.choice(names), f"Station {rng.randrange(10_000)}"]),
            "longitude": longitude,
            "latitude": latitude,
            "capacitty": rng.choice([None, 10]),
        }
        for code, (longitude, latitude) in zip(
            rng.sample(range(10_000), len(coordinates)), coordinates, strict=True
        )
    ]


@pytest.fixture(scope="module")
def neighbours(stations):
    """Map each station ID to the (distance, ID) pairs of all other stations, nearest first."""
    return {
        a["id"]: sorted((haversine_m(a, b), b["id"]) for b in stations if b is not a)
        for a in stations
    }


@pytest.mark.parametrize(
    ("count", "radius_m", "cell_capacity"),
    [(3, 1000, 8), (1, 300, 64), (5, 2000, 1000)],
)
def test_nearest_neighbours_are_exact_at_any_density(
    spark, stations, neighbours, count, radius_m, cell_capacity
):
    points = with_valid_point(
        make_station_df(spark, stations + INVALID_POSITION_STATIONS)
    ).select("id", "point")
    result = nearest_neighbours(
        points, points, count, radius_m, cell_capacity=cell_capacity
    )
    expected = [
        (origin, rank, target, distance)
        for origin, candidates in neighbours.items()
        for rank, (distance, target) in enumerate(candidates[:count], 1)
        if distance <= radius_m
    ]
    assert_same_rows(
        result.select("origin_id", "place", "target_id", "distance_m"), expected
    )


def test_service_areas_are_connected_components(spark, stations, neighbours):
    capacity_by_id = {station["id"]: station["capacitty"] or 0 for station in stations}
    expected, unvisited = [], set(neighbours)
    while unvisited:
        area = [unvisited.pop()]
        for member in area:
            adjacent_ids = {
                other_id for distance, other_id in neighbours[member] if distance <= 300
            } & unvisited
            unvisited -= adjacent_ids
            area.extend(adjacent_ids)
        expected += [
            (member, min(area), len(area), sum(map(capacity_by_id.get, area)))
            for member in area
        ]
    assert_same_rows(
        geography.assign_service_areas(
            make_station_df(spark, stations + INVALID_POSITION_STATIONS)
        ),
        expected,
    )


def test_duplicate_stations_match_on_distance_and_name_similarity(
    spark, stations, neighbours
):
    names = {
        station["id"]: (station["name"] or "").lower().strip(" ")
        for station in stations
    }
    expected = [
        (left_id, right_id, distance, edits)
        for left_id, candidates in neighbours.items()
        for distance, right_id in candidates
        if distance <= 50
        and left_id.startswith("PARIS-")
        and right_id.startswith("NANTES-")
        if names[left_id]
        and names[right_id]
        and (edits := edit_distance(names[left_id], names[right_id])) <= 2
    ]
    assert expected
    assert_same_rows(
        matching.duplicate_stations(
            make_station_df(spark, stations + INVALID_POSITION_STATIONS)
        ),
        expected,
    )


def test_suggests_closest_city_for_unmatched_names(spark):
    def normalise(name):
        return "".join(
            c
            for c in unicodedata.normalize("NFD", name.lower())
            if unicodedata.category(c)[0] in "LN"
        )

    # The names and their misspellings are synthetic test data.
    long_name = "Saint-" + "abcdefg" * 60
    names = [
        "Rezé",
        "Reze",
        "Rezo",
        "Saint-Denis",
        "SAINT DENIS",
        "Œuf",
        "Y",
        "---",
        "",
        None,
        long_name,
        "서울",
    ]
    cities = [
        (f"{index % 7}", name, 1, day(index // 7 + index % 2 * 2))
        for index, name in enumerate(names)
    ]
    spellings = [
        "rezé",
        "Rezé",
        "rez",
        "Rezéé",
        "St-Denis",
        "saintdenis ",
        "oeuf",
        "Z",
        "?",
        "서우",
    ]
    spellings += [long_name + "x", "Lyon"]
    expected = []
    for spelling in spellings:
        if spelling.lower() not in {name.lower() for name in names if name is not None}:
            candidates = [
                (-edits, created_date, code, name)
                for code, name, _, created_date in cities
                if name
                and normalise(name)
                and normalise(spelling)
                and (edits := edit_distance(normalise(name), normalise(spelling))) <= 1
            ]
            edits, _, code, name = max(candidates, default=(None,) * 4)
            expected.append((spelling, code, name, edits and -edits))
    records = make_df(
        spark,
        {"city_name": "string"},
        [(spelling,) for spelling in [*spellings, *spellings, None]],
    )
    assert_same_rows(
        matching.suggest_city_matches(
            records, make_df(spark, CITY_HISTORY.columns, cities)
        ),
        expected,
    )


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    cells = [
        (x, y, -179.9 + x * 360 / 15, -179.9 + y * 360 / 15)
        for x in range(16)
        for y in range(16)
    ]
    grid = make_df(
        spark,
        {"x": "int", "y": "int", "longitude": "double", "latitude": "double"},
        cells,
    )
    curve = (
        grid.select(geo.hilbert_index(bits=4).alias("place"), "x", "y")
        .orderBy("place")
        .collect()
    )
    assert [cell.place for cell in curve] == list(range(256))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(curve, curve[1:]))


def test_city_maps_are_valid_sorted_geojson_and_replaced_on_reexport(spark, tmp_path):
    output_dir = tmp_path / "maps 100% [é]"

    def read_documents():
        return {
            path.name: json.loads(path.read_bytes()) for path in output_dir.iterdir()
        }

    columns = dict.fromkeys(["city_code", "station_id", "name"], "string")
    columns |= {"bikes": "int", "longitude": "float", "latitude": "float"}
    large_city_rows = sorted(
        ("big", f"S-{index}", "]}", index, 2.5, 48.25) for index in range(2500)
    )
    edge_case_row = ("odd", "S-x", '"quoted"\n\\ \U0001f6b2', None, -1.5, 47.0)
    features = make_df(spark, columns, [*reversed(large_city_rows), edge_case_row])

    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "50000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS: "500",
    }
    with settings(spark, small_partition_conf):
        write_city_maps(features, str(output_dir))
        actual = read_city_maps(spark, str(output_dir)).collect()
    expected = [
        (row[0], index, *row[1:])
        for rows in (large_city_rows, [edge_case_row])
        for index, row in enumerate(rows, 1)
    ]
    assert_same_rows(actual, expected)
    written_ids = [
        feature["properties"]["station_id"]
        for feature in read_documents()["big.geojson"]["features"]
    ]
    assert written_ids == [row[1] for row in large_city_rows]

    assert (
        write_city_maps(features.where(col("city_code") == "odd"), str(output_dir)) == 1
    )
    point = {"type": "Point", "coordinates": [-1.5, 47.0]}
    feature = {
        "type": "Feature",
        "geometry": point,
        "properties": {"station_id": "S-x", "name": edge_case_row[2], "bikes": None},
    }
    assert read_documents() == {
        "odd.geojson": {
            "type": "FeatureCollection",
            "name": "odd",
            "features": [feature],
        }
    }
    (withdrawn_path,) = (tmp_path / f"{output_dir.name}.withdrawn").iterdir()
    assert len(json.loads(withdrawn_path.read_bytes())["features"]) == len(
        large_city_rows
    )


@pytest.mark.parametrize("n_stations", [20, 40])
def test_neighbour_join_partitions_scale_with_pair_count(spark, capsys, n_stations):
    ids = [f"PARIS-{n:02}" for n in range(n_stations)]
    colocated_df = make_station_df(
        spark,
        [{"id": station, "longitude": 2.35, "latitude": 48.85} for station in ids],
    )
    columns = {
        "record_id": "bigint",
        "station_id": "string",
        "fetched_at": "timestamp_ntz",
    }
    columns |= {"bicycle_available": "int", "capacitty": "int"}
    polls = [
        (station, timestamp_at(hours=hour), hour % 2, 9)
        for station in ids
        for hour in range(24)
    ]
    records = make_df(
        spark, columns, [(record_id, *poll) for record_id, poll in enumerate(polls)]
    )
    expected = [(a, b, 0, 24, 0, 12, 1.0) for a in ids for b in ids if a < b]
    with settings(spark, {TASK_ROWS: "20"}):
        result = geography.neighbour_correlation(colocated_df, records)
    result.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(station_.#\d+, (?:week#\d+, )?(\d+)\)",
        capsys.readouterr().out,
    )
    assert (
        len(partition_counts) == 4
        and min(map(int, partition_counts)) >= len(expected) / 20
    )
    assert_same_rows(result, expected)
