"""Test demand estimates and feed health checks against hand-computed results."""

import pytest

from spokehouse.analytics import demand
from spokehouse.operators.skew import HOT_KEY_ROWS, TASK_ROWS
from spokehouse.quality import feed_health
from tests.helpers import (
    DAY,
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    settings,
    partition_row_counts,
)

RECORD_COLUMNS = {
    "record_id": "bigint",
    "station_id": "string",
    "fetched_at": "timestamp_ntz",
    "bicycle_available": "int",
    "bicycle_docks_available": "int",
    "capacitty": "int",
    "city_code": "string",
}


@pytest.fixture
def polled(spark):
    """Provide a record factory for 20-dock stations in one city. Bike counts are a dict by hour or a list from hour 0."""

    def make_records(**bikes_by_station):
        rows = [
            (f"NET-{station}", timestamp_at(hours=hour), bikes, 20 - bikes, 20, "7")
            for station, series in bikes_by_station.items()
            for hour, bikes in (
                series.items() if isinstance(series, dict) else enumerate(series)
            )
        ]
        return make_df(
            spark,
            RECORD_COLUMNS,
            [(record_id, *row) for record_id, row in enumerate(rows)] * 2,
        )

    return make_records


def test_detects_truck_visits_from_sustained_step_changes(polled):
    records_df = polled(
        filled=[1, 15, 14],
        emptied=[19, 2],
        glitch=[3, 20, 3],
        busy=[2, 10, 18],
        gap={0: 0, 3: 20},
    )
    assert_same_rows(
        demand.truck_visits(records_df),
        [
            ("NET-filled", timestamp_at(hours=1), "delivery", 1, 15, 20),
            ("NET-emptied", timestamp_at(hours=1), "collection", 19, 2, 20),
        ],
    )


def test_estimates_lost_pickups_from_same_hour_and_day_type(polled):
    monday, tuesday, wednesday, saturday = (24 * offset for offset in (0, 1, 2, 5))
    series = {monday + 8: 10, monday + 9: 4, tuesday + 8: 10, tuesday + 9: 8}
    series |= {
        wednesday + 8: 0,
        wednesday + 8.5: 0,
        wednesday + 9: 3,
        saturday + 8: 0,
        saturday + 9: 0,
    }
    assert_same_rows(
        demand.lost_pickups(polled(a=series)),
        [("NET-a", day(2), 0, 1800, 0, 2.0), ("NET-a", day(5), 0, 3600, 3600, 0.0)],
    )


@pytest.mark.parametrize("n_stations", [200, 800])
def test_lost_pickups_partition_size_stays_bounded_as_station_count_grows(
    spark, polled, n_stations
):
    records_df = polled(
        **{f"s{n}": {8: 10, 9: 4, 32: 0, 33: 0} for n in range(n_stations)}
    )
    with settings(spark, {TASK_ROWS: "160", HOT_KEY_ROWS: "50"}):
        lost_pickups_df = demand.lost_pickups(records_df)
    assert max(partition_row_counts(lost_pickups_df)) <= 40
    assert_same_rows(
        lost_pickups_df,
        [(f"NET-s{n}", day(1), 0, 3600, 0, 6.0) for n in range(n_stations)],
    )


def test_dock_sizing_recommendations(polled):
    recommendations_df = demand.dock_sizing(
        polled(enlarge=[0, 20], rebalance=[0, 12], shrink=[3, 10], keep=[3, 11])
    )
    assert all(
        row.station_id == f"NET-{row.advice}" for row in recommendations_df.collect()
    )


def test_peak_hour_ties_resolve_to_earliest_hour(polled):
    rush_hours_df = demand.city_rush_hours(polled(a=[10, 9, 6, 8, 4], b=[5, 5, 4]))
    assert_same_rows(rush_hours_df, [("7", DAY, 9, 2, 4 / 9)])


def test_counts_underperforming_station_despite_high_city_service_level(polled):
    service_levels_df = demand.city_service_levels(
        polled(good=[5] * 17, bad=[0, 20, 5])
    )
    assert_same_rows(service_levels_df, [("7", DAY, 2, 20, 0.9, 1)])


def test_poll_coverage_counts_station_as_missing_only_if_it_reappears(polled):
    coverage_df = feed_health.poll_coverage(
        polled(steady=[1, 1, 1], missed={0: 1, 2: 1}, closed=[1], opened={2: 1})
    )
    assert_same_rows(
        coverage_df.select("fetched_at", "n_listed", "n_expected"),
        [
            (timestamp_at(hours=0), 3, 3),
            (timestamp_at(hours=1), 1, 2),
            (timestamp_at(hours=2), 3, 3),
        ],
    )


def test_flags_counter_unchanged_for_twelve_hours_of_polls(polled):
    records_df = polled(
        frozen=[2] + [5] * 13 + [6], night=[5] * 12, unpolled={0: 5, 20: 5}
    )
    assert_same_rows(
        feed_health.frozen_counters(records_df),
        [
            (
                "NET-frozen",
                timestamp_at(hours=1),
                timestamp_at(hours=13),
                timestamp_at(hours=14),
                13,
                5,
                15,
            )
        ],
    )
