"""Test data quality checks, audits and reports on small synthetic datasets against hand-computed results."""

import json

import pytest

from spokehouse.catalog import QUERIES
from spokehouse.quality.intake import intake_table, ingest_with_quarantine
from spokehouse.sources.datasets import Dataset
from tests.helpers import DAY, assert_same_rows, timestamp_at, day, write_dataset


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_dataset(tmp_path / name, tables)
    )


def make_record(record_id, hours=0, **fields):
    return {"record_id": record_id, "fetched_at": timestamp_at(hours=hours), **fields}


def paris(record_id, code, hours=0, bikes=None, **fields):
    return make_record(
        record_id, hours, stationcode=code, numbikesavailable=bikes, **fields
    )


def make_station(station_id, offset, city_code=None, **fields):
    return {
        "id": station_id,
        "code": station_id,
        "created_date": day(offset),
        "city_code": city_code,
        **fields,
    }


def position_north(metres):
    return {"longitude": 0.01, "latitude": metres / 111_194.93}


def statement(station_id, offset, bikes, docks=0):
    return station_id, docks, bikes, day(offset), day(offset)


def make_city(code, offset):
    return code, "Ville", 1, day(offset)


def make_fact(station_id, city_id, offset, bikes=0, docks=0):
    return station_id, city_id, docks, bikes, None, day(offset)


def test_not_null_check_flags_only_null_codes(run):
    result = run(
        "check_not_null",
        paris_records=[
            paris(1, None, name="Gare"),
            paris(1, None, name="Gare"),
            paris(2, ""),
            paris(3, " "),
        ],
        nantes_records=[make_record(1), make_record(2, number="7")],
        commune_records=[make_record(1, 5, nom="Rezé")],
    )
    expected = [
        ("paris", 1, timestamp_at(), "stationcode", "Gare"),
        ("nantes", 1, timestamp_at(), "number", None),
    ]
    assert_same_rows(
        result, [*expected, ("communes", 1, timestamp_at(hours=5), "code", "Rezé")]
    )


def test_primary_key_check_flags_only_exact_duplicates_within_poll(run):
    records = [
        paris(1, "7"),
        paris(1, "7"),
        paris(2, "007"),
        paris(3, "7", 1),
        paris(4, None),
        paris(5, None),
    ]
    records += [
        paris(9, "a"),
        paris(6, "a"),
        paris(6, "a"),
        paris(7, "A"),
        paris(8, "a "),
    ]
    result = run(
        "check_primary_key",
        paris_records=records,
        nantes_records=[make_record(1, number="007")],
    )
    assert_same_rows(
        result,
        [
            ("paris", timestamp_at(), "7", 2, 1, 1),
            ("paris", timestamp_at(), "a", 3, 2, 9),
        ],
    )


def test_foreign_key_check_reports_each_orphan_once_with_missing_keys(run):
    facts = [
        make_fact("s", "01", 0),
        make_fact("S", "01", 0),
        make_fact("s", "1", 1),
        make_fact("s ", "02", 2),
    ]
    result = run(
        "check_foreign_key",
        station_facts=facts,
        station_dim=[{"id": "s"}],
        city_dim=[{"id": "01"}],
    )
    expected = [
        ("S", "01", day(0), True, False),
        ("s", "1", day(1), False, True),
        ("s ", "02", day(2), True, True),
    ]
    assert_same_rows(result, expected)


def test_quarantines_entire_invalid_poll_with_reason(spark, warehouse, tmp_path):
    records = [
        paris(1, "a"),
        paris(1, "a"),
        paris(2, "A"),
        paris(3, "a", 1),
        paris(4, None, 1),
        paris(4, None, 1),
    ]
    records += [
        paris(5, "a", 2),
        paris(6, "a", 2),
        paris(7, None, 24),
        paris(8, "b", 24),
        paris(9, "b", 24),
    ]
    feed_df = Dataset(
        spark, write_dataset(tmp_path / "data", {"paris_records": records})
    ).records("paris")
    for _ in range(2):
        assert_same_rows(
            ingest_with_quarantine({"paris": feed_df}, warehouse).drop("feed"),
            [
                (timestamp_at(), 2, 0, 0, True, 2),
                (timestamp_at(hours=1), 2, 1, 0, False, 0),
                (timestamp_at(hours=2), 2, 0, 1, False, 0),
                (timestamp_at(hours=24), 3, 1, 1, False, 0),
            ],
        )
    ids_by_reason = {
        "null code": [3, 4],
        "repeated code": [5, 6],
        "null code and repeated code": [7, 8, 9],
    }
    quarantined = [
        (record_id, "quarantined", reason)
        for reason, ids in ids_by_reason.items()
        for record_id in ids
    ]
    stored_df = (
        intake_table(warehouse, "paris", feed_df)
        .read()
        .select("record_id", "outcome", "reason")
    )
    assert_same_rows(
        stored_df, [(1, "accepted", None), (2, "accepted", None), *quarantined]
    )


def test_drop_audit_reports_first_matching_reason(run):
    city_codes = {"a": "1", "b": None, "c": "000", "d": "2"}
    result = run(
        "fact_drop_audit",
        statement_history=[
            statement("a", 0, 9),
            *map(statement, "abcdef", [2] * 6, [1, None, 3, 4, 5, None]),
        ],
        station_history=[
            *(make_station(name, 1, code) for name, code in city_codes.items()),
            make_station("e", 3, "1"),
        ],
        city_history=[make_city("2", 0), make_city("1", 2), make_city("000", 2)],
    )
    outcomes = [
        ("loaded", 1, 1),
        ("null_city_code", 1, None),
        ("zero_city_code", 1, 3),
        ("unknown_city", 1, 4),
    ]
    expected = [(day(2), *outcome) for outcome in [*outcomes, ("no_station", 2, 5)]]
    assert_same_rows(result, [(day(0), "no_station", 1, 9), *expected])


def test_reconciles_star_schema_on_dates_common_to_all_tables(run):
    facts = [
        make_fact("same", "1", 0, None),
        make_fact("nulled", "1", 0, None),
        make_fact("moved", "2", 0),
        make_fact("x", "1", 1),
    ]
    result = run(
        "star_reconciliation",
        statement_history=[
            statement("same", 0, None),
            statement("nulled", 0, 0),
            statement("moved", 0, 2),
        ],
        station_history=[
            make_station(name, 0, "1") for name in ("same", "nulled", "moved")
        ],
        city_history=[make_city("1", 0)],
        station_facts=facts,
    )
    expected = [
        ("nulled", "1", DAY, "changed", None, 0, 0, 0),
        ("moved", "1", DAY, "missing", None, None, 2, 0),
        ("moved", "2", DAY, "extra", 0, 0, None, None),
    ]
    assert_same_rows(result, expected)


def test_flags_snapshot_below_80_percent_of_previous_row_count(run):
    cities = [
        make_city(str(code), offset)
        for offset, n_rows in ((0, 5), (2, 4), (3, 3))
        for code in range(n_rows)
    ]
    result = run(
        "snapshot_calendar", city_history=cities, station_history=[make_station("a", 4)]
    )
    assert result.count() == 15
    assert_same_rows(
        result.where("table_name = 'city_history'").drop("table_name"),
        [
            (day(0), 5, None, "ok", False),
            (day(1), 0, 5, "missing", False),
            (day(2), 4, 5, "ok", False),
            (day(3), 3, 4, "short", True),
            (day(4), 0, 3, "missing", False),
        ],
    )


def test_late_arriving_city_repair_backfills_only_dates_before_registration(run):
    city_codes = {"a": "1", "b": "0", "c": "never"}
    result = run(
        "late_city_repair",
        statement_history=[
            statement(name, offset, None, 4)
            for name in city_codes
            for offset in (-1, 0, 1)
        ],
        station_history=[
            make_station(name, offset, code)
            for name, code in city_codes.items()
            for offset in (0, 1)
        ],
        city_history=[make_city("1", 1), make_city("1", 2), make_city("0", 2)],
    )
    assert_same_rows(result, [("a", "1", 4, None, timestamp_at(), DAY, day(1))])


def test_infers_city_from_five_nearest_neighbours_breaking_ties_by_lowest_code(run):
    neighbours = [
        ("a", "2", 100),
        ("b", "2", 200),
        ("c", "3", 300),
        ("d", "1", 400),
        ("e", "1", 500),
        ("f", "2", 500),
    ]
    sites = [*neighbours, ("lost", "00", 0), ("alone", None, 2600)]
    stations = [
        make_station(name, 0, code, **position_north(metres))
        for name, code, metres in sites
    ]
    result = run(
        "infer_station_city",
        station_history=stations,
        city_history=[make_city(code, 0) for code in "123"],
    )
    assert_same_rows(result, [("lost", "1", 2, 5), ("alone", None, 0, 0)])


def test_detects_changes_between_consecutive_snapshots(run):
    stations = [
        make_station("steady", offset, latitude=float("nan")) for offset in (0, 3, 4)
    ]
    stations += [
        make_station("back", 0),
        make_station("back", 4),
        make_station("x", 0, name="a"),
        make_station("x", 3, "1", name="A"),
    ]
    assert_same_rows(
        run("station_changes", station_history=stations),
        [
            ("back", day(3), day(0), "vanished", None),
            ("back", day(4), day(3), "appeared", None),
            ("x", day(3), day(0), "changed", "city_code,name"),
            ("x", day(4), day(3), "vanished", None),
        ],
    )


def test_forward_fills_readings_for_at_most_two_hours(run):
    records = [
        paris(1, "1", 20, 9),
        paris(2, "1", 20, 0),
        paris(3, "1", 21, -1),
        paris(4, "1", 23, 6),
    ]
    result = run(
        "time_weighted_availability",
        paris_records=[*records, paris(5, "1", 24.5, 1), paris(6, None, 0, 1)],
    )
    assert_same_rows(
        result, [("PARIS-1", DAY, 10_800, 7200, 2.0), ("PARIS-1", day(1), 9000, 0, 2.0)]
    )


def test_as_of_state_expires_at_three_hours_and_tracks_city_changes(run):
    records = [
        paris(1, "a", 0, 5, code_insee_commune="1"),
        paris(2, "b", 0.5, 2, code_insee_commune="1"),
    ]
    records += [
        paris(3, "b", 2, 7, code_insee_commune="1"),
        paris(4, "b", 2, None, code_insee_commune="0"),
    ]
    old_city_rows = [
        ("1", timestamp_at(hours=hour), n, bikes, None)
        for hour, n, bikes in ((0, 1, 5), (1, 2, 7), (2, 1, 5))
    ]
    new_city_rows = [
        ("0", timestamp_at(hours=hour), 1, None, None) for hour in (2, 3, 4)
    ]
    assert_same_rows(
        run("city_bikes_as_of", paris_records=records), old_city_rows + new_city_rows
    )


def test_freshness_buckets_have_inclusive_upper_bounds(run):
    times = ["12:00:01Z", "12:45:00+01:00", "11:44:59Z", "09:00:00Z", "25:00:00Z"]
    records = [
        paris(record_id, "a", 12, duedate=f"{DAY}T{time}")
        for record_id, time in enumerate(times)
    ]
    bucket_counts = {
        "future": 1,
        "within_15_minutes": 1,
        "within_3_hours": 2,
        "unreadable": 1,
    }
    expected = [
        ("paris", DAY, bucket, count, count / 5)
        for bucket, count in bucket_counts.items()
    ]
    assert_same_rows(
        run("report_freshness", paris_records=records + records[:1]), expected
    )


def test_decomposes_available_dock_changes_by_cause(run):
    previous = {
        ("used", "1"): 5,
        ("nulled", "1"): 10,
        ("moved", "1"): 20,
        ("removed", "1"): 40,
        ("both", "1"): -1,
    }
    current = {
        ("used", "1"): 7,
        ("nulled", "1"): None,
        ("moved", "2"): 21,
        ("added", "1"): 80,
    }
    current |= {("both", "1"): 0, ("both", "2"): 3}
    facts = [
        make_fact(*key, n, docks=docks)
        for n, counts in ((0, previous), (5, current))
        for key, docks in counts.items()
    ]
    assert_same_rows(
        run("explain_dock_changes", station_facts=facts),
        [
            ("1", day(5), DAY, 74, 87, 3, -10, -20, 80, -40),
            ("2", day(5), DAY, 0, 24, 0, 0, 24, 0, 0),
        ],
    )


def test_neighbour_correlation_uses_overlapping_hours(run):
    # The 24 hours cross a week boundary. Station d is missing one hour, and e is too far from all other stations.
    metres = {"a": 0, "b": 500, "c": 501, "d": 10, "e": 1100}
    bikes = {
        "a": [0, 4] * 12,
        "b": [6, 0] * 12,
        "c": [0] * 24,
        "d": [99] + [1] * 23,
        "e": [0, 4] * 12,
    }
    readings = [
        (code, hour - 11.5, count)
        for code, counts in bikes.items()
        for hour, count in enumerate(counts)
    ]
    records = [
        paris(record_id, *reading, capacity=9)
        for record_id, reading in enumerate([*readings, ("a", 0.25, 9)])
    ]
    stations = [
        make_station(f"PARIS-{code}", 0, **position_north(distance))
        for code, distance in metres.items()
    ]
    result = run(
        "neighbour_correlation", paris_records=records, station_history=stations
    )
    expected = [
        ("PARIS-a", "PARIS-b", 500, 24, 24, 0, -1.0),
        ("PARIS-b", "PARIS-c", 1, 24, 12, 12, None),
    ]
    assert_same_rows(result, expected)
