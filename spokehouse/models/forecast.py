"""Next-day forecast of bike availability per station.

A single linear model covers all stations. It predicts the change from the last observed count, based on how far that
count deviates from the station's typical levels. It minimises absolute error to be robust to faulty counts.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    greatest,
    lag,
    least,
    lit,
    when,
    zeroifnull,
)

from spokehouse.functions.times import is_weekend
from spokehouse.models.evaluation import BacktestResult, backtest
from spokehouse.operators.snapshots import latest_snapshot_date, newest_snapshot
from spokehouse.scratch import materialize

_FEATURES = [
    "to_day_before",
    "to_recent_median",
    "to_week_mean",
    "to_overall_mean",
    "weekend_step",
]
_REWEIGHTING_PASSES = 2


def forecast_bikes(statement_history: DataFrame, test_days: int = 7) -> BacktestResult:
    """Backtest one-day-ahead forecasts on the last ``test_days`` days, training on all earlier days.

    The baseline is the station's mean over the training period.
    """
    is_held_out = (
        datediff(latest_snapshot_date(statement_history), "created_date") < test_days
    )
    predictions = _fit_predict(
        _filter_valid_counts(statement_history).withColumn("is_target", is_held_out)
    )
    return backtest(
        predictions,
        "predicted",
        "mean absolute error",
        lambda pred: F.abs(pred - col("actual")),
    )


def forecast_next_day(statement_history: DataFrame) -> DataFrame:
    """Train on the full history and forecast the next day for each station in the latest snapshot.

    Stations with no valid count in their history are omitted.
    """
    train_df = _filter_valid_counts(statement_history).withColumn(
        "is_target", lit(False)
    )
    target_df = newest_snapshot(statement_history).select(
        "station_id",
        date_add("created_date", 1).alias("created_date"),
        lit(True).alias("is_target"),
    )
    predictions = _fit_predict(
        train_df.unionByName(target_df, allowMissingColumns=True)
    )
    return predictions.select(
        "station_id", col("created_date").alias("forecast_date"), "predicted"
    )


def _filter_valid_counts(statement_history: DataFrame) -> DataFrame:
    bikes = col("bicycle_available")
    return statement_history.where(bikes >= 0).select(
        "station_id", "created_date", bikes.alias("actual")
    )


def _fit_predict(counts: DataFrame) -> DataFrame:
    """Predict the rows marked ``is_target`` with a model fitted on the remaining rows."""
    features_df = materialize(_build_features(counts))
    predicted_change = _fit_change_model(features_df.where(~col("is_target")))
    predicted = greatest(col("last") + predicted_change, lit(0.0)).alias("predicted")
    return features_df.where("is_target").select(
        "station_id", "created_date", "actual", "baseline", predicted
    )


def _build_features(counts: DataFrame) -> DataFrame:
    """Build lag and rolling features from each station's earlier days. Assumes at most one row per station per day."""
    station_window = Window.partitionBy("station_id").orderBy("created_date")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bikes, weekend = col("bikes"), col("weekend")
    counts = counts.withColumn("bikes", col("actual").cast("double"))
    history = counts.withColumn(
        "weekend", is_weekend("created_date").cast("int")
    ).withColumns(
        {
            "baseline": avg(when(~col("is_target"), bikes)).over(full_window),
            "last": lag(bikes).over(station_window),
            "second_last": lag(bikes, 2).over(station_window),
            "third_last": lag(bikes, 3).over(station_window),
            "week_mean": avg(bikes).over(station_window.rowsBetween(-7, -1)),
            "overall_mean": avg(bikes).over(preceding_window),
            "weekend_mean": avg(when(weekend == 1, bikes)).over(preceding_window),
            "weekday_mean": avg(when(weekend == 0, bikes)).over(preceding_window),
            "into_weekend": weekend - lag(weekend).over(station_window),
        }
    )
    last = col("last")
    lags = [col(name) for name in ("last", "second_last", "third_last")]
    features = (
        col("second_last") - last,
        sum(lags) - least(*lags) - greatest(*lags) - last,
        col("week_mean") - last,
        col("overall_mean") - last,
        col("into_weekend") * (col("weekend_mean") - col("weekday_mean")),
    )
    return history.dropna(subset=["last", "baseline"]).select(
        "station_id",
        "created_date",
        "actual",
        "baseline",
        "is_target",
        "last",
        (bikes - last).alias("change"),
        *(
            zeroifnull(feature).alias(name)
            for name, feature in zip(_FEATURES, features, strict=True)
        ),
    )


def _fit_change_model(train_df: DataFrame) -> Column:
    """Fit by iteratively reweighted least squares, starting from zero change, and return the prediction expression."""
    predicted_change = lit(0.0)
    if train_df.where(col("change") != 0).isEmpty():
        return predicted_change
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    regression = LinearRegression(
        labelCol="change", weightCol="weight", solver="normal", regParam=1e-3
    )
    for _ in range(_REWEIGHTING_PASSES):
        weight = 1 / greatest(F.abs(col("change") - predicted_change), lit(1.0))
        model = regression.fit(assembled_df.withColumn("weight", weight))
        coefficients = model.coefficients.toArray().tolist()
        terms = (
            col(name) * coefficient
            for name, coefficient in zip(_FEATURES, coefficients, strict=True)
        )
        predicted_change = sum(terms, lit(model.intercept))
    return predicted_change
