"""Tests for warehouse tables: upserts, constraint validation and failure handling."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, lit, raise_error, when

from spokehouse.operators.constraints import BatchValidationError
from spokehouse.plans.star import insert_fact_batches
from spokehouse.schemas import (
    CITY_DIM,
    CITY_HISTORY,
    STATION_DIM,
    STATION_FACTS,
    STATION_HISTORY,
)
from spokehouse.scratch import drop_materialized, materialize, create_scratch_folder
from spokehouse.sources.warehouse import Warehouse
from tests.helpers import DAY, assert_same_rows, day, make_df

STORED_ROWS = [("1", "One", 10, day(-1)), ("1", "One", 11, DAY), ("2", "Two", 20, DAY)]


def make_table_df(table, *rows):
    return make_df(table.spark, table.spec.columns, rows)


@pytest.fixture
def cities(warehouse):
    table = warehouse.table(CITY_HISTORY)
    table.upsert(make_table_df(table, *STORED_ROWS))
    return table


def test_upsert_replaces_matching_rows_and_preserves_others(cities):
    for _ in range(2):
        assert cities.upsert(
            make_table_df(cities, ("1", None, 12, DAY), ("01", "New", None, day(1)))
        ) == [DAY, day(1)]
        assert_same_rows(
            cities.read(),
            [
                STORED_ROWS[0],
                ("1", None, 12, DAY),
                STORED_ROWS[2],
                ("01", "New", None, day(1)),
            ],
        )


def test_upsert_does_not_rewrite_other_partitions(cities):
    def list_previous_day_files():
        return [path for path in cities.read().inputFiles() if str(day(-1)) in path]

    files_before = list_previous_day_files()
    cities.upsert(make_table_df(cities, ("1", "Uno", 12, DAY)))
    assert files_before and list_previous_day_files() == files_before


@pytest.mark.parametrize(
    ("faulty", "reason"),
    [
        ((None, "x", 1, DAY), "null id"),
        (("4", "x", 1, None), "null created_date"),
        (("3", "y", 2, DAY), "more than one"),
    ],
)
def test_rejected_batch_writes_nothing(cities, faulty, reason):
    with pytest.raises(BatchValidationError, match=reason):
        cities.upsert(make_table_df(cities, ("3", "Three", 3, DAY), faulty))
    assert_same_rows(cities.read(), STORED_ROWS)


def test_upsert_rejects_null_in_required_non_key_column(warehouse):
    stations = warehouse.table(STATION_HISTORY)
    with pytest.raises(BatchValidationError, match="null code"):
        stations.upsert(make_table_df(stations, {"id": "PARIS-1", "created_date": DAY}))


def test_upsert_rejects_missing_column(cities):
    with pytest.raises(BatchValidationError, match="column name is missing"):
        cities.upsert(make_table_df(cities, *STORED_ROWS).drop("name"))


def test_upsert_newest_keeps_latest_of_incoming_and_existing_rows(cities):
    batch_df = make_table_df(
        cities, ("1", "b", 13, DAY), ("1", "a", 12, DAY), ("2", "late", 19, DAY)
    )
    cities.upsert_newest(batch_df, order=["nb_inhabitants"])
    assert_same_rows(cities.read([DAY]), [("1", "b", 13, DAY), STORED_ROWS[2]])


def test_appends_skip_existing_keys_and_duplicates_and_can_be_compacted(cities):
    new_row = ("3", "Three", 3, DAY)
    for _ in range(2):
        cities.insert_missing(
            make_table_df(cities, new_row, new_row, ("1", "ignored", 0, DAY))
        )
    assert len(cities.read([DAY]).inputFiles()) > 1
    cities.compact([DAY])
    assert len(cities.read([DAY]).inputFiles()) == 1
    assert_same_rows(cities.read(), [*STORED_ROWS, new_row])


def test_fact_upsert_enforces_foreign_keys(warehouse):
    for spec in (CITY_DIM, STATION_DIM):
        warehouse.table(spec).upsert(
            make_table_df(warehouse.table(spec), {"id": "known"})
        )
    facts = warehouse.table(STATION_FACTS)
    parents = warehouse.parents_of(STATION_FACTS)
    valid_row = {"station_id": "known", "city_id": "known", "created_date": DAY}
    for column in STATION_FACTS.foreign_keys:
        with pytest.raises(BatchValidationError, match=f"unknown {column}"):
            facts.upsert(
                make_table_df(facts, valid_row, {**valid_row, column: "Known"}),
                parents=parents,
            )
    assert facts.read().isEmpty()
    assert facts.upsert(make_table_df(facts, valid_row), parents=parents) == [DAY]


def test_batches_are_conformed_by_column_name_and_date_defaults_only_when_omitted(
    spark, warehouse
):
    facts = warehouse.table(STATION_FACTS)
    string_columns = [
        "LAST_STATEMENT_DATE",
        "bicycle_available",
        "bicycle_docks_available",
        "City_Id",
    ]
    columns = dict.fromkeys(string_columns, "string")
    missing_date_df = make_df(
        spark, {**columns, "station_id": "int"}, [(None, "12.0", None, "007", 5)]
    )
    null_date_df = missing_date_df.withColumn("created_date", lit(None))
    rejected = insert_fact_batches(facts, [null_date_df, missing_date_df], run_date=DAY)
    assert rejected == {0: "1 key(s) with null created_date"}
    assert facts.read().collect() == [("5", "007", None, 12, None, DAY)]


@pytest.mark.parametrize(
    ("given_type", "values"),
    [
        ("double", [12.7, -0.5, float("nan"), 1e12]),
        ("string", ["12.7", "-0.5", None, "n/a"]),
    ],
)
def test_counts_are_rounded_and_cast_failure_rejects_only_its_batch(
    spark, warehouse, given_type, values
):
    facts = warehouse.table(STATION_FACTS)
    columns = {**STATION_FACTS.columns, "bicycle_available": given_type}
    rows = [
        (str(index), "c", 1, value, None, DAY) for index, value in enumerate(values)
    ]
    valid_df = make_df(spark, columns, rows[:3])
    invalid_df = make_df(spark, columns, rows[2:])
    rejected = insert_fact_batches(
        facts,
        [invalid_df, valid_df.withColumn("created_date", array()), valid_df],
        run_date=DAY,
    )
    assert (
        list(rejected) == [0, 1]
        and rejected[0] == "1 key(s) with unreadable bicycle_available"
    )
    assert [row.bicycle_available for row in sorted(facts.read().collect())] == [
        13,
        -1,
        None,
    ]


def test_fact_batches_can_be_validated_against_dimensions(warehouse):
    facts = warehouse.table(STATION_FACTS)
    orphans_df = make_table_df(
        facts, {"station_id": "s", "city_id": "c", "created_date": DAY}
    )
    assert (
        "unknown station_id"
        in insert_fact_batches(
            facts, [orphans_df], DAY, warehouse.parents_of(STATION_FACTS)
        )[0]
    )


def test_sharded_upsert_rewrites_only_affected_partition(spark, tmp_path):
    existing_rows = [
        (str(city_id), "old", 1, day(offset))
        for city_id in range(40)
        for offset in (0, 1)
    ]
    table = Warehouse(spark, str(tmp_path), buckets=2, shards=4).table(CITY_HISTORY)
    table.upsert(make_table_df(table, *existing_rows))
    files_before = table.data_files()
    table = Warehouse(spark, str(tmp_path), name="sharded").table(CITY_HISTORY)
    table.upsert(make_table_df(table, ("0", "new", 1, DAY)))
    rewritten_partitions = {
        partition
        for path, partition in files_before.items()
        if path not in table.data_files()
    }
    assert (len(set(files_before.values())), len(rewritten_partitions)) == (8, 1)
    assert_same_rows(table.read(), [("0", "new", 1, DAY), *existing_rows[1:]])


def test_failed_write_leaves_dimension_intact(spark, warehouse):
    dimension = warehouse.table(CITY_DIM)
    dimension.upsert(make_table_df(dimension, ("1", "One", 1)))
    name_expr = when(col("id") == 999, raise_error("lost disk")).otherwise("x")
    failing_df = spark.range(1000).select(
        "id", name_expr.alias("name"), lit(1).alias("nb_inhabitants")
    )
    with pytest.raises(Exception, match="lost disk"):
        dimension.replace_partitions(failing_df)
    assert dimension.read().collect() == [("1", "One", 1)]


def test_new_catalog_discovers_existing_partitions_but_not_dropped_ones(
    spark, warehouse, cities
):
    cities.drop_days([day(-1)])
    reopened = Warehouse(
        spark, warehouse.location, name=f"{warehouse.name}_again"
    ).table(CITY_HISTORY)
    assert_same_rows(reopened.read(), STORED_ROWS[1:])


def test_dropped_partition_is_moved_to_warehouse_archive(spark, tmp_path, cities):
    cities.drop_days([day(-1)])
    assert_same_rows(spark.read.parquet(cities.location), STORED_ROWS[1:])
    (archive_dir,) = tmp_path.glob("tables/_dropped/*/city_history")
    assert_same_rows(spark.read.parquet(str(archive_dir)), STORED_ROWS[:1])


def test_scratch_space_is_freed(spark):
    table = Warehouse.in_scratch(spark).table(CITY_HISTORY)
    materialized_df = materialize(make_table_df(table, *STORED_ROWS))
    table.upsert(materialized_df)
    paths = [Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()]
    table.drop_days([DAY, day(-1)])
    drop_materialized(materialized_df)
    assert paths and not any(path.exists() for path in paths)
    assert not list(
        Path(table.database.location.removeprefix("file:")).rglob("*.parquet")
    )


def test_dropped_partition_can_be_reloaded(cities):
    cities.drop_days([DAY, day(-1)])
    cities.upsert(make_table_df(cities, ("3", "Three", 3, DAY)))
    cities.insert_missing(make_table_df(cities, ("4", "Four", 4, day(-1))))
    assert_same_rows(cities.read(), [("3", "Three", 3, DAY), ("4", "Four", 4, day(-1))])


def test_location_supports_special_characters(spark, tmp_path):
    location = str(tmp_path / "it's a 100% odd=place")
    table = Warehouse(spark, location).table(CITY_HISTORY)
    table.upsert(make_table_df(table, *STORED_ROWS))
    assert_same_rows(
        Warehouse(spark, location, name="awkward").table(CITY_HISTORY).read(),
        STORED_ROWS,
    )


def test_bucket_count_of_existing_warehouse_cannot_be_changed(spark, warehouse, cities):
    for name in (warehouse.name, "another_catalog"):
        with pytest.raises(ValueError, match="in use"):
            Warehouse(spark, warehouse.location, name, buckets=4)


def test_sql_resolves_table_aliases_and_staged_results_can_be_replaced(
    warehouse, cities
):
    warehouse.sql.stage("picked", "SELECT ID FROM CONSOLIDATE_CITY")
    warehouse.sql.stage(
        "picked", "SELECT id FROM City_History WHERE NB_INHABITANTS = 20"
    )
    assert warehouse.sql.query("SELECT * FROM PICKED").collect() == [("2",)]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    scratch_dir = create_scratch_folder(spark)
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ) in scratch_dir


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark)
