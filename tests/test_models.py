"""Tests for model accuracy on held-out days, data leakage, and robustness to degenerate or sparse input."""

import datetime as dt
import math
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spokehouse.catalog import QUERIES
from spokehouse.models.forecast import forecast_bikes, forecast_next_day
from spokehouse.models.stockout import predict_current_risk, stockout_risk
from spokehouse.models.usage_types import cluster_stations_by_usage
from spokehouse.schemas import STATEMENT_HISTORY
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.feeds import PARIS
from tests.helpers import assert_same_rows, timestamp_at, day, make_df, run_duckdb

RECORD_COLUMNS = {
    "record_id": "bigint",
    "station_id": "string",
    "fetched_at": "timestamp_ntz",
    "bicycle_available": "int",
    "capacitty": "int",
}

TEST_STATEMENTS_SQL = """
WITH counts AS (
    SELECT *, created_date > (SELECT max(created_date) FROM statement_history) - 7 AS is_test
    FROM statement_history WHERE bicycle_available >= 0
)
SELECT station_id, created_date, bicycle_available,
       avg(bicycle_available) FILTER (NOT is_test) OVER (PARTITION BY station_id) AS baseline
FROM counts QUALIFY is_test AND baseline IS NOT NULL
"""

TEST_READINGS_SQL = """
WITH examples AS (
    SELECT station_id, fetched_at, lead(bikes) OVER by_time = 0 AS next_empty FROM $readings WHERE bikes >= 0
    WINDOW by_time AS (PARTITION BY station_id ORDER BY fetched_at)
    QUALIFY lead(fetched_at) OVER by_time <= fetched_at + INTERVAL 2 HOUR
)
FROM examples QUALIFY fetched_at::DATE = max(fetched_at::DATE) OVER ()
"""

HOURLY_OCCUPANCY_SQL = """
SELECT station_id, hour(fetched_at), avg(bikes / capacity) FROM $readings
WHERE feed = 'paris' AND isodow(fetched_at) <= 5 AND capacity > 0 AND bikes BETWEEN 0 AND capacity GROUP BY ALL
"""


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data(spark, request):
    return Dataset(spark, request.getfixturevalue(request.param))


def test_forecast_covers_last_week_and_beats_station_mean_baseline(data):
    result = forecast_bikes(data["statement_history"])
    rows = result.predictions.collect()
    assert_same_rows(
        [row[:4] for row in rows], run_duckdb(data.folder, TEST_STATEMENTS_SQL)[1]
    )
    assert all(0 <= row.predicted < math.inf for row in rows)
    assert result.model_error == pytest.approx(
        np.mean([abs(row.predicted - row.actual) for row in rows])
    )
    assert len(rows) < 1000 or result.model_error <= 0.8 * result.baseline_error


def test_forecast_does_not_leak_target_day_or_future_data(spark):
    def predict_through_day_27(future_bikes):
        counts = [
            (s, d, future_bikes if d >= 27 else (s * 3 + d * d) % 11)
            for s in range(6)
            for d in range(30)
        ]
        history = make_df(
            spark,
            STATEMENT_HISTORY.columns,
            [(str(s), 1, bikes, None, day(d)) for s, d, bikes in counts],
        )
        rows = (
            forecast_bikes(history)
            .predictions.where(col("created_date") <= day(27))
            .collect()
        )
        return {row[:2]: row.predicted for row in rows}

    assert predict_through_day_27(0) == pytest.approx(predict_through_day_27(200))


@pytest.mark.parametrize(
    "counts", [[5] * 12, list(range(12)), [0, 9] * 6, [3, 4] + [4] * 7, [5] * 8]
)
def test_forecast_handles_degenerate_training_data(spark, counts):
    history = make_df(
        spark,
        STATEMENT_HISTORY.columns,
        [("a", 1, bikes, None, day(d)) for d, bikes in enumerate(counts)],
    )
    predicted = [row.predicted for row in forecast_bikes(history).predictions.collect()]
    assert len(predicted) == 7 and all(0 <= value < math.inf for value in predicted)


def test_next_day_forecast_matches_backtest_on_holdout_day(data):
    history = data["statement_history"]
    (last_date,) = history.agg(F.max("created_date")).first()
    train_df = history.where(col("created_date") < last_date)
    (train_end_date,) = train_df.agg(F.max("created_date")).first()
    forecast_date = train_end_date + dt.timedelta(days=1)
    holdout_df = history.where(col("created_date") == last_date).withColumn(
        "created_date", lit(forecast_date)
    )

    forecast = {row[:2]: row.predicted for row in forecast_next_day(train_df).collect()}
    backtest_rows = forecast_bikes(
        train_df.union(holdout_df), test_days=1
    ).predictions.collect()
    expected = {row[:2]: row.predicted for row in backtest_rows if row[:2] in forecast}
    assert len(expected) > 0.8 * len(backtest_rows)
    assert {key: forecast[key] for key in expected} == pytest.approx(expected)


def test_risk_covers_last_day_and_beats_base_rate(data):
    result = stockout_risk(data.station_records())
    rows = result.predictions.collect()
    assert_same_rows(
        [row[:3] for row in rows], run_duckdb(data.folder, TEST_READINGS_SQL)[1]
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    assert result.model_error == pytest.approx(
        np.mean([(row.risk - row.next_empty) ** 2 for row in rows])
    )
    assert len(rows) < 1000 or result.model_error <= 0.6 * result.baseline_error


def test_risk_does_not_leak_future_readings(spark):
    def score_through_hour_60(future_bikes):
        polls = product(range(5), range(70))
        rows = [
            (
                h,
                str(s),
                timestamp_at(hours=h),
                future_bikes if h > 60 else (s + h // 4) % 3,
                9,
            )
            for s, h in polls
        ]
        predictions = stockout_risk(
            make_df(spark, RECORD_COLUMNS, rows)
        ).predictions.collect()
        return {
            row[:2]: row.risk
            for row in predictions
            if row.fetched_at <= timestamp_at(hours=60)
        }

    assert score_through_hour_60(0) == score_through_hour_60(7)


def test_current_risk_scores_latest_reading_of_recently_active_stations(spark):
    series = {"drains": [5, 1, 0] * 16 + [5, 1], "stocked": [8] * 49, "gone": [0] * 40}
    rows = [
        (h, name, timestamp_at(hours=h), bikes, 9)
        for name, counts in series.items()
        for h, bikes in enumerate(counts)
    ]
    draining, stocked = sorted(
        predict_current_risk(make_df(spark, RECORD_COLUMNS, rows * 2)).collect()
    )
    assert (draining[:2], stocked[:2]) == (
        ("drains", timestamp_at(hours=49)),
        ("stocked", timestamp_at(hours=48)),
    )
    assert draining.risk > 0.8 and stocked.risk < 0.05


def test_clusters_converge_with_inertia_at_most_peak_time_baseline(data):
    hourly_occupancy = {}
    for station, hour, occupancy in run_duckdb(data.folder, HOURLY_OCCUPANCY_SQL)[1]:
        hourly_occupancy.setdefault(station, np.full(24, np.nan))[hour] = occupancy
    hour_counts = {
        station: np.isfinite(means).sum() for station, means in hourly_occupancy.items()
    }
    rows = cluster_stations_by_usage(data.network_records(PARIS)).collect()
    assert {row.station_id: row.n_hours for row in rows} == {
        station: n for station, n in hour_counts.items() if n >= 12
    }

    profiles = np.array(
        [
            np.nan_to_num(
                hourly_occupancy[row.station_id]
                - np.nanmean(hourly_occupancy[row.station_id])
            )
            for row in rows
        ]
    )

    def get_centroid_distances(labels):
        return {
            label: np.linalg.norm(
                profiles - profiles[labels == label].mean(axis=0), axis=1
            )
            for label in set(labels)
        }

    def get_assigned_centroid_distances(labels):
        distances = get_centroid_distances(labels)
        return np.array([distances[label][index] for index, label in enumerate(labels)])

    labels = np.array([row.cluster_id for row in rows])
    assigned_distances = get_assigned_centroid_distances(labels)
    assert set(labels) <= {0, 1, 2, 3}
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (
        np.mean(
            assigned_distances
            <= np.min(list(get_centroid_distances(labels).values()), axis=0) + 1e-12
        )
        >= 0.97
    )
    assert (assigned_distances**2).sum() <= (
        get_assigned_centroid_distances(profiles.argmax(axis=1) // 6) ** 2
    ).sum() + 1e-9


def test_finds_four_clusters_when_all_profiles_share_peak_time(spark):
    def get_bike_count(pattern, hour):
        return 10 if hour == 0 else 9 * (hour // 6 == pattern)

    polls = product(range(4), range(3), range(24))
    rows = [
        (h, f"{pattern}-{n}", timestamp_at(hours=h), get_bike_count(pattern, h), 10)
        for pattern, n, h in polls
    ]
    assignments = {
        (row.station_id[0], row.cluster_id)
        for row in cluster_stations_by_usage(
            make_df(spark, RECORD_COLUMNS, rows)
        ).collect()
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 4


def test_clustering_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(RuntimeError, match="have not settled"):
        cluster_stations_by_usage(
            Dataset(spark, sample_dir).network_records(PARIS), max_passes=0
        )


@pytest.mark.parametrize(
    ("name", "metric"), [("bike_forecast", "absolute"), ("stockout_risk", "squared")]
)
def test_model_query_logs_model_and_baseline_errors_without_logging_config(
    spark, sample_dir, caplog, name, metric
):
    QUERIES[name](spark, sample_dir)
    assert re.search(
        rf"mean {metric} error: [\d.]+ for the model, [\d.]+ for the baseline",
        caplog.text,
    )
