"""However the input is split, ordered and interrupted, a streaming job must end with the batch result."""

import json
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from spokehouse.schemas import STATEMENT_HISTORY
from spokehouse.sources.datasets import TABLE_COLUMNS, Dataset
from spokehouse.sources.feeds import NANTES, PARIS
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming import queries
from spokehouse.streaming.alerts import EmptyAlerts, SilentStations
from spokehouse.streaming.boards import CityBoard, CityWindows
from spokehouse.streaming.loads import (
    DistinctReports,
    FactJoin,
    StatementLoad,
    StationDimLoad,
)
from tests.helpers import (
    DAY,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    day,
    run_ahead,
    write_dataset,
)
from tests.odd_tables import build_edge_case_tables


def statement_load(warehouse, data, streams):
    if not warehouse.table(STATEMENT_HISTORY).days():
        warehouse.copy_from(data, [STATEMENT_HISTORY])
    return StatementLoad(warehouse), [streams["feed_responses"]]


def station_dim_load(warehouse, data, streams):
    job = StationDimLoad(warehouse)
    job.start_from(data["station_dim"])
    return job, [streams.station_records()]


def fact_join(warehouse, data, streams):
    return FactJoin(warehouse, data.newest("city_history")), [
        streams["statement_history"],
        streams["station_history"],
    ]


def city_board(warehouse, data, streams):
    return CityBoard(warehouse, data.newest("city_history")), [
        streams.network_records(PARIS)
    ]


def city_windows(warehouse, data, streams):
    return CityWindows(warehouse, data["city_history"]), [
        streams.network_records(NANTES)
    ]


def setup_with_both_feeds(job_class):
    return lambda warehouse, _, streams: (
        job_class(warehouse),
        [streams.station_records()],
    )


JOB_SETUPS = {
    queries.stream_feed_load: statement_load,
    queries.stream_station_dim: station_dim_load,
    queries.stream_fact_join: fact_join,
    queries.stream_city_docks: city_board,
    queries.stream_city_windows: city_windows,
    queries.stream_dedup_readings: setup_with_both_feeds(DistinctReports),
    queries.stream_empty_alerts: setup_with_both_feeds(EmptyAlerts),
    queries.stream_silent_stations: setup_with_both_feeds(SilentStations),
}


def split_into_deliveries(tables, count):
    """Split every table roughly by time, with a fifth of the rows in any delivery at all."""
    generator = random.Random(11)
    parts = [{} for _ in range(count)]
    for name, rows in tables.items():
        rows = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(TABLE_COLUMNS[name], row, strict=True))
            )
            for row in rows
        ]
        rows.sort(key=lambda row: str(row.get("fetched_at") or row.get("created_date")))
        for index, row in enumerate(rows):
            part = (
                generator.randrange(count)
                if generator.random() < 0.2
                else index * count // len(rows)
            )
            parts[part].setdefault(name, []).append(row)
    return parts


def run_with_restarts_and_crash(spark, folder, odd_dir, query):
    """Feed a job three disordered deliveries, restarting it for each and crashing it during the second."""
    inbox = folder / "inbox"

    def restarted():
        warehouse = Warehouse(spark, str(folder / "tables"))
        return JOB_SETUPS[query](
            warehouse, Dataset(spark, odd_dir), Dataset(spark, inbox, streaming=True)
        )

    for number, delivery in enumerate(
        split_into_deliveries(build_edge_case_tables(), count=3)
    ):
        write_dataset(inbox, delivery, part=number)
        if number == 1:
            job, streams = restarted()
            write = job.apply

            def write_and_crash_before_the_commit(batch, write=write):
                write(batch)
                raise InterruptedError("lost the cluster")

            job.apply = write_and_crash_before_the_commit
            with pytest.raises(StreamingQueryException, match="lost the cluster"):
                job.catch_up(*streams)
        job, streams = restarted()
        result = job.catch_up(*streams)
    return result


@pytest.fixture(scope="module")
def rough_rides(request, spark, tmp_path_factory, odd_dir):
    root = tmp_path_factory.mktemp("streams")

    def ride(query):
        return run_with_restarts_and_crash(spark, root / query.__name__, odd_dir, query)

    with run_ahead(
        request, test_late_deliveries_and_a_crash_change_nothing, "query", ride
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", JOB_SETUPS, ids=lambda query: query.__name__)
def test_late_deliveries_and_a_crash_change_nothing(rough_rides, odd_dir, query):
    assert_matches_sql(rough_rides[query].result(), query, odd_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Adds rows to the tables of an inbox, and returns the inbox as streams."""
    numbers = iter(range(100))
    return lambda **tables: Dataset(
        spark, write_dataset(tmp_path / "inbox", tables, next(numbers)), streaming=True
    )


def paris_record(record_id, hours, bikes, **fields):
    arrival = {"record_id": record_id, "fetched_at": timestamp_at(hours=hours)}
    return {**arrival, "stationcode": "1", "numbikesavailable": bikes, **fields}


def test_an_alert_spans_days_and_late_records_shift_and_cancel_it(warehouse, deliver):
    job = EmptyAlerts(warehouse)

    def alerts_after(*records):
        return [
            row[1:]
            for row in job.catch_up(
                deliver(paris_records=records).station_records()
            ).collect()
        ]

    assert alerts_after(paris_record(1, 1, 0), paris_record(2, 30, 0)) == []
    assert alerts_after(paris_record(3, 100, 0)) == [
        (timestamp_at(hours=1), timestamp_at(hours=100), None)
    ]
    assert alerts_after(paris_record(4, 200, 5)) == [
        (timestamp_at(hours=1), timestamp_at(hours=100), timestamp_at(hours=200))
    ]
    assert alerts_after(paris_record(5, 50, 0)) == [
        (timestamp_at(hours=1), timestamp_at(hours=50), timestamp_at(hours=200))
    ]
    assert alerts_after(paris_record(6, 50, 2)) == []


def test_a_silence_is_raised_by_other_stations_and_filled_by_a_late_record(
    warehouse, deliver
):
    job = SilentStations(warehouse)

    def silences_after(*records):
        return job.catch_up(deliver(paris_records=records).station_records()).collect()

    assert silences_after(paris_record(1, 22, 0)) == []
    assert silences_after(paris_record(2, 26, 0, stationcode="2")) == [
        ("PARIS-1", timestamp_at(hours=22), None)
    ]
    assert silences_after(paris_record(3, 27, 0)) == [
        ("PARIS-1", timestamp_at(hours=22), timestamp_at(hours=27))
    ]
    assert silences_after(paris_record(4, 25, None)) == []


def test_a_backlog_is_worked_off_in_bounded_micro_batches(spark, warehouse, deliver):
    for poll in range(3):
        inbox = deliver(
            paris_records=[
                paris_record(poll, poll, poll // 2, duedate=f"{DAY}T00:00:00Z")
            ]
        ).folder
    job = DistinctReports(warehouse)
    query = job.start(
        Dataset(spark, inbox, streaming=True, batch_bytes=1).network_records(PARIS),
        availableNow=True,
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert_same_rows(
        job.result(), [("PARIS-1", timestamp_at(), 0), ("PARIS-1", timestamp_at(), 1)]
    )


def test_any_report_time_is_stored_once_in_a_bounded_number_of_partitions(
    warehouse, deliver
):
    times = [
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:59:59-01:00",
        *(f"{day(n)}T00:00:00Z" for n in range(10_000)),
    ]
    records = [
        paris_record(number, 0, 1, duedate=text) for number, text in enumerate(times)
    ]
    for delivery in (records, records[:3]):
        job = DistinctReports(warehouse)
        reports = job.catch_up(deliver(paris_records=delivery).station_records())
    extremes = reports.selectExpr(
        "count(*)", "string(min(reported_at))", "string(max(reported_at))"
    ).first()
    assert extremes == (len(times), "0000-12-31 23:00:00", "+10000-01-01 00:59:59")
    assert len(job.reports.days()) == 366


@pytest.mark.parametrize(
    ("set_up", "tables"),
    [
        (statement_load, ["origins", "history"]),
        (station_dim_load, ["dimension"]),
        (city_board, ["states", "subtotals", "board"]),
        (setup_with_both_feeds(EmptyAlerts), ["stretches"]),
        (setup_with_both_feeds(SilentStations), ["stretches"]),
    ],
    ids=["statements", "dimension", "board", "empty", "silent"],
)
def test_a_batch_of_one_station_rewrites_one_shard(
    spark, tmp_path, deliver, set_up, tables
):
    def poll(number, codes):
        fields = [
            {"stationcode": str(code), "code_insee_commune": str(code)}
            for code in codes
        ]
        records = [
            paris_record(100 * number + code, number, 0, **more)
            for code, more in zip(codes, fields)
        ]
        response = (
            number,
            "paris",
            1,
            timestamp_at(hours=number),
            200,
            json.dumps(fields),
        )
        job, streams = set_up(
            warehouse, data, deliver(paris_records=records, feed_responses=[response])
        )
        job.catch_up(*streams)
        return [getattr(job, name).data_files() for name in tables]

    warehouse = Warehouse(spark, str(tmp_path / "tables"), shards=4)
    data = Dataset(
        spark,
        deliver(
            city_history=[(str(code), "Ville", 1, DAY) for code in range(1, 30)]
        ).folder,
    )
    for before, after in zip(poll(1, range(1, 30)), poll(2, [7]), strict=True):
        assert len(set(before.values())) == 4
        assert len({cell for path, cell in before.items() if path not in after}) == 1


def test_a_late_record_recomputes_no_other_station(warehouse, deliver):
    job, days = SilentStations(warehouse), range(5)
    records = [
        paris_record(10 * code + n, 24 * n, 0, stationcode=str(code))
        for code in range(20)
        for n in days
    ]
    job.catch_up(deliver(paris_records=records).station_records())

    detect, seen = job._detect, []
    job._detect = lambda readings: seen.extend(readings.rows().collect()) or detect(
        readings
    )
    late = paris_record(900, 1, 0)
    timely = paris_record(901, 97, 0, stationcode="2")
    silences = job.catch_up(deliver(paris_records=[late, timely]).station_records())
    assert Counter(row.station_id for row in seen) == {"PARIS-1": 6, "PARIS-2": 3}
    assert silences.count() == 20 * 4


def test_a_city_leaves_the_board_with_its_last_station(spark, warehouse, deliver):
    cities = [("7", "Sept", 1, DAY)]
    streams = deliver(
        paris_records=[paris_record(1, 1, 4, code_insee_commune="7")],
        city_history=cities,
    )
    job = CityBoard(warehouse, Dataset(spark, streams.folder).newest("city_history"))
    assert job.catch_up(streams.network_records(PARIS)).collect() == [
        ("7", "Sept", 1, None, 4, timestamp_at(hours=1))
    ]
    streams = deliver(paris_records=[paris_record(2, 2, 4, code_insee_commune="0")])
    assert job.catch_up(streams.network_records(PARIS)).collect() == []


def test_refused_responses_and_records_without_code_are_quarantined(warehouse, deliver):
    body = '[{"stationcode": "1"}, {"name": "Gare"}]'
    # The cut-off body is made up for the test.
    responses = [
        (1, "paris", 1, timestamp_at(), 200, body),
        (2, "nantes", 1, timestamp_at(), 200, "["),
    ]
    job = StatementLoad(warehouse)
    assert (
        job.catch_up(deliver(feed_responses=responses * 2)["feed_responses"]).count()
        == 1
    )
    assert job.refused.read().select("response_id", "body", "verdict").collect() == [
        (2, "[", "not_an_array")
    ]
    ((response_id, index, record),) = (
        job.without_code.read()
        .select("response_id", "element_index", "record")
        .collect()
    )
    assert (response_id, index) == (1, 1) and "Gare" in record


def test_untimely_reports_are_set_aside_with_their_reason(spark, warehouse, deliver):
    times = ["n/a", f"{DAY}T12:00:01Z", f"{DAY}T08:59:59Z", f"{DAY}T09:00:00Z"]
    records = [
        {"record_id": n, "fetched_at": timestamp_at(hours=12), "last_update": text}
        for n, text in enumerate(times)
    ]
    streams = deliver(nantes_records=records)
    job = CityWindows(warehouse, Dataset(spark, streams.folder)["city_history"])
    job.catch_up(streams.network_records(NANTES))
    reasons = job.untimely.read().select("record_id", "reason")
    assert_same_rows(reasons, [(0, "unreadable"), (1, "future"), (2, "overdue")])
