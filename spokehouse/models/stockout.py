"""Stockout risk: the probability that a station has no bikes at its next poll.

The model is a hierarchy of empirical rates: overall, then grouped successively by current bike count, previous bike
count and station. Each level is shrunk towards its parent, more strongly for smaller samples. Training is a
single-pass count aggregation, and the model itself is a distributed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from spokehouse.analytics.intraday import build_bike_count_timelines
from spokehouse.functions.times import day_of, hours
from spokehouse.models.evaluation import BacktestResult, backtest
from spokehouse.operators.keyed import lookup_join
from spokehouse.scratch import materialize

_FEATURE_LEVELS = (
    ["stock"],
    ["stock", "previous_stock"],
    ["stock", "previous_stock", "station_id"],
)
# Weight of the parent level's rate, as a pseudo-count.
_PRIOR_WEIGHT = 20
# Caps on the bike count features; higher counts do not affect the risk.
_AMPLE_STOCK, _AMPLE_PREVIOUS_STOCK = 10, 4


def stockout_risk(records: DataFrame, max_gap_hours: int = 2) -> BacktestResult:
    """Backtest on the last day with labelled readings, training only on labels known before that day.

    The baseline always predicts the overall stockout rate of the training set.
    """
    labelled = materialize(
        _build_features_and_labels(records, max_gap_hours).where(
            isnotnull("next_empty")
        )
    )
    test_day = labelled.agg(F.max(day_of("fetched_at"))).scalar()
    scored = _score_risk(
        labelled.where(day_of("fetched_at") == test_day),
        labelled.where(col("known_on") < test_day),
    )
    predictions = materialize(
        scored.select("station_id", "fetched_at", "next_empty", "risk", "baseline")
    )
    label = col("next_empty").cast("double")
    return backtest(
        predictions, "risk", "mean squared error", lambda pred: (pred - label) ** 2
    )


def predict_current_risk(records: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Train on all labelled data and score each station's last reading, if within ``max_gap_hours`` of the latest."""
    features_df = materialize(_build_features_and_labels(records, max_gap_hours))
    is_recent = (
        col("fetched_at")
        >= features_df.agg(F.max("fetched_at") - hours(max_gap_hours)).scalar()
    )
    is_unlabelled = isnull("next_empty")
    scored = _score_risk(
        features_df.where(is_unlabelled & is_recent), features_df.where(~is_unlabelled)
    )
    return scored.select("station_id", "fetched_at", "risk")


def _score_risk(target_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the ``risk`` estimated from ``train_df`` to ``target_df``, with the overall training rate as ``baseline``."""
    counts = train_df.groupBy(*_FEATURE_LEVELS[-1]).agg(
        count("*").alias("n"), count_if("next_empty").alias("n_empty")
    )
    counts = materialize(counts)
    overall_rate = zeroifnull(
        counts.agg(try_divide(F.sum("n_empty"), F.sum("n"))).scalar()
    )

    scored = target_df.withColumns({"baseline": overall_rate, "risk": overall_rate})
    smoothed_rate = (zeroifnull("n_empty") + col("risk") * _PRIOR_WEIGHT) / (
        zeroifnull("n") + _PRIOR_WEIGHT
    )
    for level in _FEATURE_LEVELS:
        level_counts = counts.groupBy(*level).agg(
            F.sum("n").alias("n"), F.sum("n_empty").alias("n_empty")
        )
        if "station_id" not in level:
            # Safe to broadcast: both stock features are capped, so these levels have at most 11 and 66 rows.
            level_counts = broadcast(level_counts)
        scored = (
            lookup_join(scored, level_counts, level)
            .withColumn("risk", smoothed_rate)
            .drop("n", "n_empty")
        )
    return scored


def _build_features_and_labels(records: DataFrame, max_gap_hours: int) -> DataFrame:
    """Build features for each reading, and label it if the next reading is within ``max_gap_hours``."""
    timelines = build_bike_count_timelines(records).with_adjacent(
        "bikes", max_hours=max_gap_hours, look_back=True
    )
    return timelines.rows().select(
        "station_id",
        "fetched_at",
        least("bikes", lit(_AMPLE_STOCK)).alias("stock"),
        least(coalesce("previous.bikes", lit(-1)), lit(_AMPLE_PREVIOUS_STOCK)).alias(
            "previous_stock"
        ),
        (col("next.bikes") == 0).alias("next_empty"),
        day_of("next.fetched_at").alias("known_on"),
    )
