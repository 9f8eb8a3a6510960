"""Moving averages and long-term trends of each station's daily bike counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, unix_date, when

_EPSILON = 1e-12


def moving_average(statement_history: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the rolling count, mean, min and max of each station's bikes over the trailing calendar days."""
    window = (
        Window.partitionBy("station_id")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    aggregations = {
        "n_values": count,
        "avg_bikes": avg,
        "min_bikes": F.min,
        "max_bikes": F.max,
    }
    return statement_history.withColumn("day_number", unix_date("created_date")).select(
        "station_id",
        "created_date",
        "bicycle_available",
        *(
            agg_fn("bicycle_available").over(window).alias(name)
            for name, agg_fn in aggregations.items()
        ),
    )


def station_trend(statement_history: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit a least-squares line to each station's bike count by calendar day, and return its slope and R-squared.

    The sums are exact, so a constant series has a slope of exactly 0 regardless of its magnitude.
    """
    x = unix_date("created_date").cast("bigint")
    y = col("bicycle_available").cast("bigint")
    terms = {
        "x": x,
        "y": y,
        "xx": x * x,
        "xy": (x * y).cast("decimal(19,0)"),
        "yy": (y * y).cast("decimal(19,0)"),
    }
    sums = (
        statement_history.where(y.isNotNull())
        .groupBy("station_id")
        .agg(
            count("*").alias("n_days"),
            *(F.sum(term).alias(name) for name, term in terms.items()),
        )
        .where(col("n_days") >= min_days)
    )

    def scaled_covariance(first: str, second: str) -> Column:
        product_term = col("n_days").cast("decimal(7,0)") * col(first + second).cast(
            "decimal(29,0)"
        )
        return (
            product_term
            - col(first).cast("decimal(17,0)") * col(second).cast("decimal(17,0)")
        ).cast("double")

    def snap_to_zero(value: Column) -> Column:
        return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)

    slope = try_divide(scaled_covariance("x", "y"), scaled_covariance("x", "x"))
    r_squared = try_divide(
        slope * scaled_covariance("x", "y"), scaled_covariance("y", "y")
    )
    return sums.select(
        "station_id",
        "n_days",
        snap_to_zero(slope).alias("bikes_per_day"),
        snap_to_zero(r_squared).alias("r_squared"),
    )
