"""Compare the generic operators with brute force, using settings that force their skew-handling code paths."""

import random
from itertools import accumulate, groupby
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, count, count_distinct, least, lit, when

from spokehouse.operators import graphs
from spokehouse.operators.graphs import connected_components, find_tree_roots
from spokehouse.operators.running import with_preceding_max, with_preceding_sum
from spokehouse.operators.similarity import candidate_pairs, similar_names
from spokehouse.operators.skew import (
    HOT_KEY_ROWS,
    TASK_ROWS,
    with_range_slices,
    split_hot_keys,
)
from spokehouse.operators.timelines import Timelines
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    edit_distance,
    make_df,
    settings,
    partition_row_counts,
)

TIMELINE_COLUMNS = {"key": "string", "time": "timestamp_ntz", "state": "int"}


@pytest.fixture(
    params=[0, 250, 10_000], ids=["all keys hot", "one key hot", "no key hot"]
)
def any_skew(spark, request):
    with settings(
        spark,
        {
            HOT_KEY_ROWS: str(request.param),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def timelines():
    """Return time-ordered rows for each key, with varied gaps and run lengths, including multi-day runs."""
    rng = random.Random(1)

    def make_timeline(key, size, change_rate):
        gaps = [1, 1, 1, 7, 7, 60, 3600, 7200, 7201, 36_000, 240_000]
        offsets = accumulate(rng.choice(gaps) for _ in range(size))
        changes = accumulate(rng.random() < change_rate for _ in range(size))
        return [
            (key, timestamp_at(seconds=offset), change % 2)
            for offset, change in zip(offsets, changes, strict=True)
        ]

    specs = [
        ("hot", 600, 0.5),
        ("steady", 200, 0.05),
        ("flat", 30, 0),
        ("single", 1, 0),
    ]
    return [make_timeline(*spec) for spec in specs]


@pytest.fixture
def in_spark(spark, any_skew, timelines):
    return Timelines.of(
        make_df(spark, TIMELINE_COLUMNS, sum(timelines, [])), ["key"], ["time"]
    )


def test_only_high_frequency_keys_are_hot(spark):
    df = spark.range(600_000).select(
        when(col("id") % 3 > 0, col("id") % 1000).alias("key")
    )
    regular, hot = split_hot_keys(df, ["key"])
    assert (regular.is_hot, regular.rows.count()) == (False, 400_000)
    assert (hot.is_hot, hot.rows.groupBy("key").count().collect()) == (
        True,
        [(None, 200_000)],
    )
    assert [split.is_hot for split in split_hot_keys(regular.rows, ["key"])] == [False]


def test_all_rows_are_hot_when_hot_key_limit_is_exceeded(spark):
    with settings(spark, {HOT_KEY_ROWS: "0"}):
        (split,) = split_hot_keys(spark.range(5000), ["id"])
    assert split.is_hot and split.rows.count() == 5000


def test_deduplicates_to_latest_arrival_per_timestamp(spark, any_skew, timelines):
    rows = sum(timelines, [])
    arrivals = [(*row, 5) for row in rows] * 2 + [
        (key, time, None, 4) for key, time, _ in rows[::3]
    ]
    df = make_df(spark, {**TIMELINE_COLUMNS, "arrival": "int"}, arrivals)
    assert_same_rows(
        Timelines.of(df, ["key"], ["time"]).last_by("arrival").rows(), rows
    )


def test_runs_are_merged_across_slices(in_spark, timelines):
    expected = []
    for rows in timelines:
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        for run, next_run in zip(runs, [*runs[1:], None], strict=True):
            key, last_at, state = run[-1]
            head = [(row[1],) for row in run[:3]]
            expected.append(
                (key, state, len(run), head, last_at, next_run and next_run[0][1])
            )
    assert sorted(in_spark.runs(col("state"), head_size=3).collect()) == sorted(
        expected
    )


def test_finds_next_row_regardless_of_gap(in_spark, timelines):
    expected = [
        (*row, next_row and next_row[1:2])
        for rows in timelines
        for row, next_row in zip(rows, [*rows[1:], None])
    ]
    assert_same_rows(in_spark.with_adjacent().rows(), expected)


def test_finds_adjacent_rows_across_midnight_only_within_max_gap(in_spark, timelines):
    def get_if_within_gap(row, other):
        return (
            other[1:]
            if other and abs((other[1] - row[1]).total_seconds()) <= 7200
            else None
        )

    expected = [
        (*row, get_if_within_gap(row, next_row), get_if_within_gap(row, prev_row))
        for rows in timelines
        for prev_row, row, next_row in zip([None, *rows], rows, [*rows[1:], None])
    ]
    assert_same_rows(
        in_spark.with_adjacent("state", max_hours=2, look_back=True).rows(), expected
    )


def test_running_aggregates_accumulate_across_slices(spark, any_skew):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), n, rng.randint(0, 99))
        for n in rng.sample(range(-500, 500), 400)
    ]
    preceding_values = [
        [value for g, n, value in rows if g == group and n < number]
        for group, number, _ in rows
    ]
    df = make_df(spark, {"group": "string", "number": "bigint", "value": "int"}, rows)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = with_preceding_sum(df, ["group"], ["number"], col("value"), "result")
        maxima = with_preceding_max(df, ["group"], ["number"], col("value"), "result")
    assert_same_rows(
        totals, [(*row, sum(values)) for row, values in zip(rows, preceding_values)]
    )
    assert_same_rows(
        maxima,
        [
            (*row, max(values, default=None))
            for row, values in zip(rows, preceding_values)
        ],
    )


def test_preserves_tied_rows_with_and_without_skew_handling(spark, any_skew):
    df = make_df(
        spark, {"group": "string", "number": "int"}, [("a", 1), ("a", 1), ("a", 2)]
    )
    maxima = with_preceding_max(df, ["group"], ["number"], col("number"), "result")
    assert_same_rows(maxima, [("a", 1, None), ("a", 1, 1), ("a", 2, 1)])


def test_subsecond_burst_is_split_into_balanced_slices(spark):
    burst_df = make_df(
        spark,
        TIMELINE_COLUMNS,
        [("hot", timestamp_at(microseconds=n), 0) for n in range(4000)],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        slice_sizes = dict(
            with_range_slices(burst_df, ["key"], ["time"])
            .groupBy("_slice")
            .count()
            .collect()
        )
    assert len(slice_sizes) == 8 and max(slice_sizes.values()) < 1000


@pytest.mark.parametrize(
    "prefix", ["station de la place de la ", "x" * 90], ids=["long", "very long"]
)
def test_common_prefix_does_not_inflate_candidate_pairs(spark, prefix):
    rng, n_names = random.Random(6), 150
    left = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n_names)
    ]
    right = [
        name[: index % 7] + name[index % 7 + index % 4 :]
        for index, name in enumerate(left)
    ]
    dfs = [
        make_df(spark, {"name": "string"}, [(prefix + name,) for name in names])
        for names in (left, right)
    ]
    candidates = set(candidate_pairs(*dfs, 2, direct_limit=8).distinct().collect())
    assert {
        (prefix + a, prefix + b)
        for a in left
        for b in right
        if edit_distance(a, b) <= 2
    } <= candidates
    assert len(candidates) < 8 * n_names


@pytest.mark.parametrize(("max_edits", "direct_limit"), [(1, 0), (2, 0), (2, 1000)])
def test_similar_names_finds_all_pairs_within_edit_distance(
    spark, max_edits, direct_limit
):
    rng, alphabet = random.Random(4), "abé\U0001f6b2"

    def apply_random_edits(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    base_names = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(20), 33, 70]
    ]
    left, right = (
        {apply_random_edits(base_name) for base_name in base_names for _ in range(8)}
        for _ in range(2)
    )
    expected = [
        (0, left_name, right_name, edits)
        for left_name in left
        for right_name in right
        if abs(len(left_name) - len(right_name)) <= max_edits
        and (edits := edit_distance(left_name, right_name)) <= max_edits
    ]
    dfs = (
        make_df(
            spark, {"group": "int", "name": "string"}, [(0, name) for name in names]
        )
        for names in (left, right)
    )
    assert_same_rows(
        similar_names(*dfs, max_edits, within=["group"], direct_limit=direct_limit),
        expected,
    )


def test_connected_components_of_long_path_star_and_cycles(spark):
    path = random.Random(5).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((1000, leaf) for leaf in range(1001, 1100))]
    edges += [(2000, 2001), (2001, 2000), (7777, 7777)]
    members = {}
    for node, component in connected_components(
        make_df(spark, {"a": "int", "b": "int"}, edges)
    ).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(300)),
        list(range(1000, 1100)),
        [2000, 2001],
        [7777],
    ]


def test_star_graphs_converge_in_two_iterations(spark):
    edges = spark.range(20, 20_000).select(
        (col("id") % 20).alias("a"), col("id").alias("b")
    )
    with patch.object(graphs, "_leaders", wraps=graphs._leaders) as leaders_spy:
        labels = connected_components(edges)
    assert leaders_spy.call_count == 2
    component_stats = labels.groupBy("component").agg(
        count("*"), count_distinct(col("node") % 20)
    )
    assert_same_rows(component_stats.drop("component"), [(1000, 1)] * 20)


def test_finds_roots_of_deep_and_wide_trees(spark):
    edges = [(node, node - 1) for node in range(1, 34)] + [
        (node, 100) for node in range(101, 150)
    ]
    expected = [(node, 0, node) for node in range(1, 34)] + [
        (node, 100, 1) for node in range(101, 150)
    ]
    assert_same_rows(
        find_tree_roots(make_df(spark, {"node": "int", "parent": "int"}, edges)),
        expected,
    )


def test_regular_key_partition_sizes_are_bounded_after_hot_key_split(spark):
    df = spark.range(30_000, numPartitions=1).withColumn(
        "key", least(col("id"), lit(20_000))
    )
    with settings(spark, {HOT_KEY_ROWS: "1000", TASK_ROWS: "500"}):
        regular, hot = split_hot_keys(df, ["key"])
    partition_sizes = partition_row_counts(regular.rows)
    assert (sum(partition_sizes), hot.rows.count()) == (20_000, 10_000)
    assert max(partition_sizes) < 750
