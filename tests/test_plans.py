"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from spokehouse.analytics import queries as analytics
from spokehouse.analytics.availability import build_standard_reports
from spokehouse.catalog import QUERIES
from spokehouse.operators.constraints import flag_orphans
from spokehouse.operators.keyed import lookup_join
from spokehouse.plans.star import snapshot_facts
from spokehouse.schemas import (
    HISTORY_TABLES,
    STATION_DIM,
    STATION_FACTS,
    STATION_HISTORY,
)
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.warehouse import Warehouse
from tests.helpers import DAY, assert_matches_sql, timestamp_at, settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_lookup_join_on_large_aggregate_uses_skew_join(spark, plan_of):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 300_000, numPartitions=8).withColumn("key", key)
    counts_df = skewed_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, counts_df, ["key"]).agg(
            F.sum("count"), count("id"), F.max("id")
        )
        assert joined_df.collect() == [(100_000**2 + 200_000, 300_000, 299_999)]
    assert "skew=true" in plan_of(joined_df)


def test_docks_report_prunes_facts_to_one_partition(spark, warehouse, odd_dir, plan_of):
    warehouse.copy_from(Dataset(spark, odd_dir), [STATION_HISTORY, STATION_FACTS])
    plan = plan_of(build_standard_reports(warehouse)["docks_available_by_city"])
    assert re.search(
        r"station_facts.*\(1 paths\).*PartitionFilters: \[.*created_date#\d+ = 2025-03-29",
        plan,
    )


def test_docks_query_filters_cities_before_single_statement_join(spark, odd_dir):
    plan = (
        analytics.docks_available_by_city(spark, odd_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    (station_join,) = re.finditer(
        r"(?m)^(\W*)Join Inner, \(station_id#\d+ = station_id#\d+\).*\n", plan
    )
    join_subtree = re.match(
        rf"(?:\W{{{len(station_join[1]) + 1},}}\w.*\n)*", plan[station_join.end() :]
    )[0]
    assert (
        "Join LeftSemi" in join_subtree
        and "IN (paris,nantes,vincennes)" in join_subtree
    )


def test_bucketed_station_foreign_key_check_avoids_shuffle(
    spark, tmp_path, odd_dir, plan_of
):
    warehouse = Warehouse(spark, str(tmp_path), buckets=3)
    warehouse.copy_from(Dataset(spark, odd_dir), [STATION_DIM, STATION_FACTS])
    facts_df = warehouse.table(STATION_FACTS).read()
    stations_df = warehouse.table(STATION_DIM).read()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in plan_of(
            flag_orphans(
                facts_df, "station_id", stations_df, "orphan", may_be_hot=False
            )
        )


def test_report_scans_prune_unused_columns(spark, odd_dir, plan_of):
    read_schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*)>",
            plan_of(analytics.station_flows(spark, odd_dir)),
        )
    )
    assert read_schemas == {
        "record_id:bigint,fetched_at:timestamp_ntz,stationcode:string,numbikesavailable:int",
        "record_id:bigint,fetched_at:timestamp_ntz,number:string,available_bikes:int",
    }


def test_top_n_per_city_applies_limit_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit \[city_id.*Partial",
        plan_of(analytics.emptiest_stations(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "station_flows",
        "hourly_occupancy_profile",
        "empty_full_episodes",
        "truck_visits",
        "lost_pickups",
    ],
)
def test_timeline_report_shuffles_once_without_hot_keys(spark, odd_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, odd_dir)).count("Exchange") == 1


def test_exploded_rows_are_not_broadcast(spark, odd_dir, plan_of):
    assert "Broadcast" not in plan_of(analytics.nearest_stations(spark, odd_dir))


def test_bucketed_join_and_aggregation_by_station_avoid_shuffle(
    spark, tmp_path, odd_dir, plan_of
):
    dataset = Dataset(spark, odd_dir)
    warehouse = Warehouse(spark, str(tmp_path), buckets=3)
    warehouse.copy_from(dataset, [STATION_DIM, STATION_FACTS])
    reopened = Warehouse(spark, str(tmp_path), name="bucketed")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        averages_df = build_standard_reports(reopened)["avg_bikes_per_station"]
        assert "Exchange" not in plan_of(averages_df)
    assert_matches_sql(averages_df, analytics.avg_bikes_per_station, odd_dir)


def test_bucketed_daily_join_shuffles_only_by_city(spark, tmp_path, odd_dir, plan_of):
    warehouse = Warehouse(spark, str(tmp_path), buckets=3)
    warehouse.copy_from(Dataset(spark, odd_dir), HISTORY_TABLES)
    cities_df, stations_df, statements_df = (
        warehouse.table(spec).newest_snapshot() for spec in HISTORY_TABLES
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = re.findall(
            r"Exchange .*",
            plan_of(snapshot_facts(statements_df, stations_df, cities_df, DAY)),
        )
    assert shuffles and all("city_id" in shuffle for shuffle in shuffles)
