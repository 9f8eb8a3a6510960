"""Tests that rebalancing truck tours are feasible, meet every station's need, and are reasonably short."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest

from spokehouse.analytics.rebalancing import rebalancing_needs, rebalancing_routes
from tests.helpers import assert_same_rows, make_df, haversine_m

STOCK_COLUMNS = {
    "station_id": "string",
    "city_code": "string",
    "bikes": "int",
    "capacitty": "int",
    "longitude": "float",
    "latitude": "float",
}
TRUCK_CAPACITY = 20


@pytest.fixture(scope="module")
def stocks():
    rng = random.Random(7)

    def make_station(index, city):
        position = 2.3 + rng.uniform(0, 0.1), 48.8 + rng.uniform(0, 0.1)
        return (
            f"{city}-{index}",
            city,
            rng.randint(0, 20),
            rng.randint(15, 30),
            *position,
        )

    city_sizes = {"big": 400, "small": 6, "lonely": 1}
    overfull = ("big-overfull", "big", 255, 130, 2.35, 48.85)
    return [overfull] + [
        make_station(index, city)
        for city, size in city_sizes.items()
        for index in range(size)
    ]


@pytest.fixture(scope="module")
def tours(spark, stocks):
    stops = rebalancing_routes(
        make_df(spark, STOCK_COLUMNS, stocks), TRUCK_CAPACITY
    ).collect()
    return [list(tour) for _, tour in groupby(sorted(stops), key=lambda stop: stop[:3])]


def test_every_tour_is_feasible(stocks, tours):
    stations = {row[0]: dict(zip(STOCK_COLUMNS, row, strict=True)) for row in stocks}
    for tour in tours:
        loads = list(accumulate(stop.bikes_loaded for stop in tour))
        assert [stop.stop for stop in tour] == list(range(1, len(tour) + 1))
        assert [stop.on_board for stop in tour] == loads
        assert loads[-1] == 0 and all(0 <= load <= TRUCK_CAPACITY for load in loads)
        assert all(
            stop.bikes_loaded
            and stations[stop.station_id]["city_code"] == stop.city_code
            for stop in tour
        )
        leg_distances = [
            haversine_m(stations[a.station_id], stations[b.station_id])
            for a, b in zip(tour, tour[1:])
        ]
        assert [stop.leg_m for stop in tour] == [0, *leg_distances]


def test_tours_meet_all_station_needs(spark, stocks, tours):
    delivered = Counter()
    for stop in sum(tours, []):
        delivered[stop.station_id] -= stop.bikes_loaded
    needs = rebalancing_needs(make_df(spark, STOCK_COLUMNS, stocks)).collect()
    assert dict(delivered) == {
        need.station_id: need.to_add for need in needs if need.to_add
    }


def test_tour_legs_are_much_shorter_than_random_baseline(stocks, tours):
    stations = [dict(zip(STOCK_COLUMNS, row, strict=True)) for row in stocks]
    baseline_distance = sum(
        haversine_m(a, b) for a, b in zip(stations, stations[1:])
    ) / len(stations)
    leg_distances = [
        stop.leg_m for tour in tours for stop in tour[1:] if stop.city_code == "big"
    ]
    assert sum(leg_distances) / len(leg_distances) < baseline_distance / 4


def test_unmet_needs_have_reason_and_distant_pair_gets_separate_tour(spark):
    plausible = [
        ("centre-full", "c", 10, 10, 2.35, 48.85),
        ("centre-empty", "c", 0, 20, 2.36, 48.85),
        ("far-full", "c", 10, 10, 2.35, 49.37),
        ("far-empty", "c", 0, 10, 2.351, 49.37),
        ("swapped", "c", 12, 10, 48.85, 2.35),
        ("nowhere", "c", 3, 10, None, None),
    ]
    implausible = [
        ("199 bikes", "c", 199, 37, 2.35, 48.85),
        ("int limit", "c", 2**31 - 1, 2**31 - 1, 2.35, 48.85),
    ]
    routes_df = rebalancing_routes(
        make_df(spark, STOCK_COLUMNS, plausible + implausible)
    )
    assert_same_rows(
        routes_df.select(
            "area_id",
            "tour",
            "station_id",
            "bikes_loaded",
            "leg_m",
            "bikes_unmet",
            "reason",
        ),
        [
            ("centre-empty", 1, "centre-full", 5, 0, None, None),
            ("centre-empty", 1, "centre-empty", -5, 732, None, None),
            (
                "centre-empty",
                None,
                "centre-empty",
                None,
                None,
                5,
                "no_partner_in_reach",
            ),
            ("far-empty", 1, "far-full", 5, 0, None, None),
            ("far-empty", 1, "far-empty", -5, 72, None, None),
            ("swapped", None, "swapped", None, None, -7, "no_partner_in_reach"),
            (None, None, "nowhere", None, None, 2, "no_position"),
            (None, None, "199 bikes", None, None, None, "implausible_counts"),
            (None, None, "int limit", None, None, None, "implausible_counts"),
        ],
    )
