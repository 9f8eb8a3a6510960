"""Tests for reruns, backfills and materialised aggregates, including recovery from interrupted jobs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, lit

from spokehouse.analytics import changes
from spokehouse.plans import history, queries, star
from spokehouse.plans.guarded import QuarantiningFactLoader
from spokehouse.plans.rollback import roll_back
from spokehouse.plans.summaries import FactRetention, StationMeans
from spokehouse.schemas import CITY_DIM, CITY_HISTORY, STATION_DIM, STATION_FACTS
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.feeds import PARIS
from tests.helpers import assert_matches_sql, assert_same_rows, day, make_df, run_duckdb


def facts(spark, *rows):
    return make_df(
        spark,
        STATION_FACTS.columns,
        [(station, "c", 1, bikes, None, day(n)) for station, n, bikes in rows],
    )


def stop(*_):
    raise InterruptedError


def test_station_means_handle_updates_reruns_and_interruption(
    spark, warehouse, monkeypatch
):
    means = StationMeans(warehouse)
    means.facts.upsert(facts(spark, ("a", 0, 10), ("a", 1, 20), ("b", 1, 7)))
    means.rebuild()
    rerun_batch = facts(spark, ("a", 1, 2), ("b", 1, None), ("c", 2, 5))
    expected = [("a", 2, 2, 12, 6.0), ("b", 1, 0, None, None), ("c", 1, 1, 5, 5.0)]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(means.facts, "merge", stop)
        means.load(rerun_batch)
    for batch in (rerun_batch, rerun_batch):
        means.load(batch)
        assert_same_rows(means.read(), expected)

    means.load(facts(spark, ("a", 1, 100)))
    means.load(rerun_batch)
    assert_same_rows(means.read(), expected)


@pytest.mark.parametrize("facts_were_written", [False, True])
def test_station_means_match_facts_after_interruption_and_new_batch(
    spark, warehouse, monkeypatch, facts_were_written
):
    means = StationMeans(warehouse)
    means.load(facts(spark, ("a", 0, 10)))
    original_merge = means.facts.merge

    def recompute_means():
        bikes = col("bicycle_available")
        return (
            means.facts.read()
            .groupBy("station_id")
            .agg(count("*"), count(bikes), F.sum(bikes), avg(bikes))
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            means.facts,
            "merge",
            lambda batch: stop(facts_were_written and original_merge(batch)),
        )
        means.load(facts(spark, ("a", 0, 11), ("a", 1, 20), ("b", 1, 5)))
    assert_same_rows(means.read(), recompute_means())
    means.load(facts(spark, ("a", 1, 22)))
    assert_same_rows(means.read(), recompute_means())


def test_batch_with_orphan_fact_is_quarantined_until_dimension_keys_exist(
    spark, warehouse
):
    def upsert_members(spec, *ids):
        warehouse.table(spec).upsert(
            make_df(spark, spec.columns, [{"id": member_id} for member_id in ids])
        )

    loader = QuarantiningFactLoader(warehouse)
    upsert_members(STATION_DIM, "a")
    upsert_members(CITY_DIM, "c")
    unknown_city_df = facts(spark, ("x", 0, 1)).withColumn("city_id", lit("C"))
    incoming_df = facts(spark, ("a", 0, None), ("a", 1, 2), ("b", 1, 3)).union(
        unknown_city_df
    )
    for _ in range(2):
        assert_same_rows(
            loader.offer(incoming_df),
            [("c", day(0), 1, 0), ("c", day(1), 2, 1), ("C", day(0), 1, 1)],
        )
    assert_same_rows(loader.facts.read(), facts(spark, ("a", 0, None)))
    reason = "unknown station_id"
    expected_reasons = [
        ("a", reason),
        ("b", reason),
        ("x", f"{reason} and unknown city_id"),
    ]
    assert_same_rows(
        loader.held.read().select("station_id", "reason"), expected_reasons
    )

    upsert_members(STATION_DIM, "b", "x")
    assert_same_rows(loader.retry(), [("c", day(1), 2, 0), ("C", day(0), 1, 1)])
    assert_same_rows(loader.facts.read(), incoming_df.subtract(unknown_city_df))
    assert_same_rows(
        loader.held.read().select("station_id", "reason"), [("x", "unknown city_id")]
    )


def test_rollback_restores_deletes_or_keeps_dimension_members(
    spark, warehouse, monkeypatch
):
    history_rows = [
        ("old", "First", 0),
        ("old", None, 1),
        ("now", "Good", 2),
        ("gone", "Listed", 0),
    ]
    history_rows += [(city, "Bad", 3) for city in ("old", "now", "new", "c")]
    city_history = warehouse.table(CITY_HISTORY)
    city_dim = warehouse.table(CITY_DIM)
    city_history.upsert(
        make_df(
            spark,
            CITY_HISTORY.columns,
            [(city, name, n, day(n)) for city, name, n in history_rows],
        )
    )
    city_dim.upsert(
        make_df(
            spark,
            CITY_DIM.columns,
            [(city, "Bad", 3) for city in ("old", "now", "new", "c", "gone")],
        )
    )
    means = StationMeans(warehouse)
    means.load(facts(spark, ("a", 2, 1), ("a", 3, 99)))
    expected_files = {
        path: partition
        for path, partition in city_history.data_files().items()
        if partition.day <= day(2)
    }

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(city_history, "drop_days", stop)
        roll_back(warehouse, day(2))
    for _ in range(2):
        roll_back(warehouse, day(2))
        assert_same_rows(
            city_dim.read(),
            [("old", None, 1), ("now", "Good", 2), ("c", "Bad", 3), ("gone", "Bad", 3)],
        )
    assert city_history.data_files() == expected_files
    assert means.read().collect() == [("a", 1, 1, 1, 1.0)]


def test_rollback_rejects_days_already_rolled_up(spark, warehouse):
    retention = FactRetention(warehouse)
    retention.facts.upsert(facts(spark, ("a", 2, 1), ("a", 40, 1)))
    retention.roll_up()
    with pytest.raises(ValueError, match=f"up to {day(2)}"):
        roll_back(warehouse, day(1))
    assert retention.facts.days() == [day(40)]


def test_rollup_counts_each_fact_exactly_once(spark, warehouse, monkeypatch):
    retention = FactRetention(warehouse)
    retention.facts.upsert(
        facts(spark, ("a", 0, 1), ("a", 1, None), ("a", 3, 4), ("a", 30, 8))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention.facts, "drop_days", stop)
        retention.roll_up()
    assert_same_rows(retention.mean_bikes(), [("a", 13 / 3)])
    assert retention.roll_up() == [day(0), day(1)]
    assert retention.roll_up() == []
    assert retention.facts.days() == [day(3), day(30)]

    retention.facts.upsert(facts(spark, ("a", 2, 2), ("b", 0, 16), ("a", 31, 32)))
    retention.roll_up()
    assert_same_rows(
        retention.read().drop("city_id", "sum_docks"),
        [
            ("week", "a", day(0), 4, 3, 7),
            ("week", "b", day(0), 1, 1, 16),
            ("day", "a", day(30), 1, 1, 8),
            ("day", "a", day(31), 1, 1, 32),
        ],
    )


def test_incremental_poll_loads_match_single_load(spark, warehouse, odd_dir):
    data = Dataset(spark, odd_dir)
    for start_hour in (0, 8, 16):
        polls = data.network_records(PARIS).where(
            hour("fetched_at").between(start_hour, start_hour + 7)
        )
        star.load_polls_as_reruns(warehouse, polls, data.newest("city_history"))
    assert_matches_sql(
        warehouse.table(STATION_FACTS).read(), queries.same_day_rerun, odd_dir
    )

    _, expected_rejects = run_duckdb(
        odd_dir,
        "SELECT DISTINCT fetched_at FROM paris_records WHERE stationcode IS NULL",
    )
    assert expected_rejects
    assert_same_rows(
        warehouse.table(history.REJECTED_POLLS).read().select("fetched_at"),
        expected_rejects,
    )


def test_backfill_loads_latest_attributes_per_dimension_member(
    spark, warehouse, odd_dir
):
    data = Dataset(spark, odd_dir)
    star.backfill_star(
        warehouse,
        data["statement_history"],
        data["station_history"],
        data["city_history"],
    )
    for spec, source in ((CITY_DIM, "city_history"), (STATION_DIM, "station_history")):
        _, expected = run_duckdb(
            odd_dir,
            f"SELECT id, last(name ORDER BY created_date) FROM {source} GROUP BY id",
        )
        assert_same_rows(warehouse.table(spec).read().select("id", "name"), expected)


def test_incremental_station_versions_match_full_rebuild(spark, warehouse, odd_dir):
    stations = Dataset(spark, odd_dir)["station_history"]
    versions = changes.StationVersionStore(warehouse)
    latest_dates = sorted(
        date for (date,) in stations.select("created_date").distinct().collect()
    )[-3:]
    versions.build(stations.where(col("created_date") < latest_dates[0]))
    initial_closed_files = versions.closed.data_files().keys()
    for date in [*latest_dates, latest_dates[-1], latest_dates[0]]:
        versions.update(stations.where(col("created_date") == date))
    assert_same_rows(versions.read(), changes.build_station_versions(stations))
    assert (
        initial_closed_files
        and initial_closed_files <= versions.closed.data_files().keys()
    )
