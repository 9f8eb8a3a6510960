"""Tests that compare sketch estimates with exact results, on inputs large enough to force approximation."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

from spokehouse.analytics import sketches
from spokehouse.schemas import STATION_FACTS
from tests.helpers import timestamp_at, day, make_df

RECORD_COLUMNS = {
    "record_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "city_code": "string",
    "bicycle_available": "int",
    "capacitty": "int",
}


def test_distinct_empty_stations_from_stored_sketches(spark, warehouse):
    rng = random.Random(8)
    facts = [
        (f"S-{n}", "big", 1, 0, None, day(d))
        for d in (0, 1, 7)
        for n in rng.sample(range(30_000), 12_000)
    ]
    facts += [("", "small", 1, 0, None, day(d)) for d in range(9)]
    facts += [
        ("S-1", "never", 1, bikes, None, day(d))
        for d, bikes in enumerate([None, -1, 3])
    ]
    sketch_table = warehouse.table(sketches.EMPTY_STATION_SKETCHES)
    sketch_table.upsert(
        sketches.build_empty_station_sketches(
            make_df(spark, STATION_FACTS.columns, facts)
        )
    )

    exact = {}
    for station, city, _, bikes, _, created_date in facts:
        for period in (
            (str(day((created_date - day(0)).days // 7 * 7)), "all")
            if bikes == 0
            else ()
        ):
            exact.setdefault((city, period), []).append(station)
    estimates = sketches.estimate_empty_stations_by_period(
        sketch_table.read()
    ).collect()
    assert {row[:2]: row.n_facts for row in estimates} == {
        group: len(stations) for group, stations in exact.items()
    }
    for row in estimates:
        distinct_count = len(set(exact[row[:2]]))
        assert (
            row.approx_stations >= 1
            and abs(row.approx_stations - distinct_count) <= 0.05 * distinct_count
        )


def test_occupancy_quantiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(9)
    city_sizes = {"big": 60_000, "": 1, "pair": 2, "few": 11}
    valid_rows = [
        (city, rng.randint(0, 997), 997)
        for city, size in city_sizes.items()
        for _ in range(size)
    ]
    invalid_rows = [
        ("few", -1, 10),
        ("few", 11, 10),
        ("few", 0, 0),
        ("few", None, 10),
        ("few", 1, None),
        (None, 1, 10),
    ]
    records = [
        (record_id, timestamp_at(), *row)
        for record_id, row in enumerate(valid_rows + invalid_rows)
    ]
    estimates = sketches.occupancy_quantiles(
        make_df(spark, RECORD_COLUMNS, records + records[-12:] * 5)
    ).collect()

    assert {row.city_code: row.n_records for row in estimates} == city_sizes
    for city, size, *quantiles in estimates:
        occupancies = sorted(
            bikes / capacity for code, bikes, capacity in valid_rows if code == city
        )
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            ranks = range(
                bisect_left(occupancies, value) + 1,
                bisect_right(occupancies, value) + 1,
            )
            assert any(
                abs(rank - probability * size) <= 0.01 * size + 1 for rank in ranks
            )


def test_hotspots_include_heavy_hitters_and_exclude_infrequent_cities(spark):
    rng = random.Random(10)
    cities = (
        ["hot"] * 20_000
        + ["edge"] * 610
        + ["under"] * 299
        + [str(n) for n in range(39_091)]
    )
    rng.shuffle(cities)
    rows = [(timestamp_at(), city, 0) for city in cities] + [
        (timestamp_at(days=1), "", 0),
        (timestamp_at(), None, 0),
        (timestamp_at(), "hot", None),
    ]
    records = [(record_id, *row, None) for record_id, row in enumerate(rows)]
    hotspots = sketches.stockout_hotspots(
        make_df(spark, RECORD_COLUMNS, records + records[:500])
    ).collect()

    assert {(row.poll_date, row.city_code, row.n_total) for row in hotspots} == {
        (day(0), "hot", 60_000),
        (day(0), "edge", 60_000),
        (day(1), "", 1),
    }
    exact = Counter([*cities, ""])
    assert all(
        math.isclose(
            row.approx_records, exact[row.city_code], abs_tol=0.005 * row.n_total
        )
        for row in hotspots
    )
