"""Pre-aggregated fact summaries that keep station means cheap to compute as the fact table grows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from spokehouse.functions.times import week_start
from spokehouse.operators.keyed import union_all
from spokehouse.schemas import STATION_FACTS, TableSpec
from spokehouse.scratch import cached
from spokehouse.sources.warehouse import Warehouse

STATION_TOTALS = TableSpec(
    "station_totals",
    {
        "station_id": "string",
        "n_facts": "bigint",
        "n_values": "bigint",
        "sum_bikes": "bigint",
        "open_days": "array<date>",
    },
    key=("station_id",),
)

WEEKLY_TOTALS = TableSpec(
    "weekly_totals",
    {
        "station_id": "string",
        "city_id": "string",
        "period_start": "date",
        "n_facts": "bigint",
        "n_bike_values": "bigint",
        "sum_bikes": "bigint",
        "sum_docks": "bigint",
        "weekdays": "int",
    },
    key=("station_id", "city_id", "period_start"),
    day_column="period_start",
)


def _week_start(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def _weekday_bit() -> Column:
    return expr("shiftleft(1, weekday(created_date))")


class StationMeans:
    """Per-station totals, updated incrementally on each load so that means never require scanning older facts.

    The totals cover all stored facts except those dated in ``open_days``, which is saved in the same write. A load
    marks its days as open, updates their facts and then closes them. The means therefore stay correct if a load fails
    at any step, regardless of what is loaded next.
    """

    _MEASURES = ("n_facts", "n_values", "sum_bikes")

    def __init__(self, warehouse: Warehouse):
        self.facts = warehouse.table(STATION_FACTS)
        self.totals = warehouse.table(STATION_TOTALS)

    def rebuild(self) -> None:
        """Recompute the totals from all stored facts. Call before the first load and after external fact changes."""
        self.totals.rewrite(
            self._summed([self._contributions(self.facts.read(), sign=1)], open_days=[])
        )

    def load(self, new_facts: DataFrame) -> None:
        """Upsert facts and update the totals, reading only the totals and the affected fact partitions."""
        with cached(new_facts):
            batch = self.facts.checked(new_facts)
            self.totals.replace_partitions(
                self._totals_without(
                    batch.days, self._contributions(batch.rows, sign=0)
                )
            )
            self.facts.merge(batch)
        self.totals.replace_partitions(self._totals_without([]))

    def read(self) -> DataFrame:
        """Return each station's fact count and the number, sum and mean of its non-null bike counts."""
        sum_bikes = when(col("n_values") > 0, col("sum_bikes"))
        avg_bikes = try_divide(sum_bikes, "n_values")
        totals = self._totals_without([]) if self._open_days() else self.totals.read()
        return totals.where(col("n_facts") > 0).select(
            "station_id",
            "n_facts",
            "n_values",
            sum_bikes.alias("sum_bikes"),
            avg_bikes.alias("avg_bikes"),
        )

    def _open_days(self) -> set[dt.date]:
        return {
            day
            for row in self.totals.read().select("open_days").take(1)
            for day in row.open_days
        }

    def _totals_without(
        self, days: Collection[dt.date], *extra_deltas: DataFrame
    ) -> DataFrame:
        """Return the totals with only ``days`` excluded and marked as open.

        Zero-valued rows in ``extra_deltas`` ensure that even the first load has a row in which to store ``open_days``.
        """
        previously_open = self._open_days()
        to_add = self._contributions(
            self.facts.read(previously_open - set(days)), sign=1
        )
        to_subtract = self._contributions(
            self.facts.read(set(days) - previously_open), sign=-1
        )
        return self._summed(
            [self.totals.read().drop("open_days"), to_add, to_subtract, *extra_deltas],
            days,
        )

    @staticmethod
    def _contributions(facts: DataFrame, sign: int) -> DataFrame:
        bikes = col("bicycle_available").cast("bigint")
        return facts.select(
            "station_id",
            lit(sign).alias("n_facts"),
            (bikes.isNotNull().cast("int") * sign).alias("n_values"),
            (zeroifnull(bikes) * sign).alias("sum_bikes"),
        )

    def _summed(
        self, contributions: Sequence[DataFrame], open_days: Collection[dt.date]
    ) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._MEASURES)
        totals = union_all(contributions).groupBy("station_id").agg(*sums)
        return totals.withColumn(
            "open_days", lit(sorted(open_days)).cast("array<date>")
        )


class FactRetention:
    """Retains recent facts at daily grain and older ones as weekly totals, preserving exact station means."""

    _MEASURES = ("n_facts", "n_bike_values", "sum_bikes", "sum_docks")

    def __init__(self, warehouse: Warehouse):
        self.facts = warehouse.table(STATION_FACTS)
        self.weekly = warehouse.table(WEEKLY_TOTALS)

    def roll_up(self, retention_days: int = 28) -> list[dt.date]:
        """Roll up expired daily partitions into weekly totals, drop them and return their dates.

        A partition expires once it is at least ``retention_days`` older than the latest one. The ``weekdays`` bitmask
        records which days each total includes, so no fact is double-counted even if the job fails between writing
        the totals and dropping the partitions.
        """
        days = self.facts.days()
        expired_days = [day for day in days if (days[-1] - day).days >= retention_days]
        if expired_days:
            pending = self._as_totals(
                self._unfolded(expired_days), week_start("created_date")
            )
            sums = (F.sum(name).alias(name) for name in self._MEASURES)
            by_week = (
                self.weekly.read(map(_week_start, expired_days))
                .unionByName(pending)
                .groupBy(*WEEKLY_TOTALS.key)
            )
            self.weekly.replace_partitions(
                by_week.agg(*sums, bit_or("weekdays").alias("weekdays"))
            )
            self.facts.drop_days(expired_days)
        return expired_days

    def read(self) -> DataFrame:
        """Union the weekly totals and daily facts, counting each fact once. ``grain`` is 'week' or 'day'."""
        columns = [*WEEKLY_TOTALS.key, *self._MEASURES]
        weekly_totals = self.weekly.read(self.weekly.days()).select(
            lit("week").alias("grain"), *columns
        )
        daily_totals = self._as_totals(
            self._unfolded(self.facts.days()), col("created_date")
        )
        return weekly_totals.unionByName(
            daily_totals.select(lit("day").alias("grain"), *columns)
        )

    def last_folded_day(self) -> dt.date | None:
        """Return the latest date rolled up into the weekly totals, or None if there are no totals."""
        if not (weeks := self.weekly.days()):
            return None
        (weekday_mask,) = self.weekly.read(weeks[-1:]).agg(bit_or("weekdays")).first()
        return weeks[-1] + dt.timedelta(days=weekday_mask.bit_length() - 1)

    def mean_bikes(self) -> DataFrame:
        """Return each station's ``avg_bikes`` across both daily and rolled-up facts."""
        mean = try_divide(F.sum("sum_bikes"), F.sum("n_bike_values"))
        return self.read().groupBy("station_id").agg(mean.alias("avg_bikes"))

    def _unfolded(self, days: Sequence[dt.date]) -> DataFrame:
        """Return the facts for ``days`` that are not yet rolled up. Only days in already stored weeks need the join."""
        stored_weeks = set(self.weekly.days())
        overlapping_days = {day for day in days if _week_start(day) in stored_weeks}
        weekday_masks = self.weekly.read(map(_week_start, overlapping_days)).select(
            *WEEKLY_TOTALS.key, "weekdays"
        )
        pending = (
            self.facts.read(overlapping_days)
            .withColumn("period_start", week_start("created_date"))
            .join(weekday_masks, list(WEEKLY_TOTALS.key), "left")
            .where(zeroifnull("weekdays").bitwiseAND(_weekday_bit()) == 0)
        )
        return self.facts.read(set(days) - overlapping_days).unionByName(
            pending.select(*STATION_FACTS.columns)
        )

    @staticmethod
    def _as_totals(facts: DataFrame, period_start: Column) -> DataFrame:
        return facts.select(
            "station_id",
            "city_id",
            period_start.alias("period_start"),
            lit(1).cast("bigint").alias("n_facts"),
            isnotnull("bicycle_available").cast("bigint").alias("n_bike_values"),
            col("bicycle_available").cast("bigint").alias("sum_bikes"),
            col("bicycle_docks_available").cast("bigint").alias("sum_docks"),
            _weekday_bit().alias("weekdays"),
        )
