"""Queries that train and score the models on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import forecast, stockout, usage_types
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.feeds import PARIS


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group Paris stations into four clusters by weekday occupancy profile."""
    return usage_types.cluster_stations_by_usage(
        Dataset(spark, data_dir).network_records(PARIS)
    )


def bike_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's one-day-ahead forecasts for the last week, with actual bike counts and a baseline."""
    return forecast.forecast_bikes(
        Dataset(spark, data_dir)["statement_history"]
    ).predictions


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the bike count at each current station for the day after the latest snapshot."""
    return forecast.forecast_next_day(Dataset(spark, data_dir)["statement_history"])


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a stockout at the station's next poll, for each reading on the last day."""
    return stockout.stockout_risk(
        Dataset(spark, data_dir).station_records()
    ).predictions.drop("baseline")


def current_stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a stockout at the next poll, for each station that reported in the last two hours."""
    return stockout.predict_current_risk(Dataset(spark, data_dir).station_records())
