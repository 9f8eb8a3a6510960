"""Per-key time series operators: deduplication, lead/lag, and runs of the same state (gaps and islands).

A regular key's timeline is a single window partition, and chained operators share one shuffle and one sort.
A hot key's timeline is range-partitioned into similarly sized slices, which are merged using their boundary rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from spokehouse.functions.times import hours
from spokehouse.operators.keyed import latest_per_key, union_all
from spokehouse.operators.skew import KeySplit, with_range_slices, split_hot_keys


@dataclass(frozen=True)
class Timelines:
    """Rows sorted by ``order`` per ``key``. The order starts with a timestamp and has no ties after :meth:`last_by`."""

    parts: Sequence[KeySplit]
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> Timelines:
        return cls(split_hot_keys(df, key), key, order)

    def rows(self) -> DataFrame:
        return union_all(split.rows for split in self.parts)

    def where(self, condition: Column) -> Timelines:
        return self._changed(lambda split: split.rows.where(condition))

    def last_by(self, tiebreaker: str) -> Timelines:
        """Deduplicate on the key and order, keeping the row with the greatest ``tiebreaker``, then drop that column."""

        def deduplicate(split: KeySplit) -> DataFrame:
            if split.is_hot:
                return latest_per_key(
                    split.rows, [*self.key, *self.order], [tiebreaker]
                ).drop(tiebreaker)
            window = Window.partitionBy(*self.key).orderBy(*self.order, tiebreaker)
            is_last = lit(False)
            for col_name in self.order:
                is_last |= ~lead(col_name).over(window).eqNullSafe(col(col_name))
            return (
                split.rows.withColumn("_is_last", is_last)
                .where("_is_last")
                .drop("_is_last", tiebreaker)
            )

        return self._changed(deduplicate)

    def with_adjacent(
        self, *value_cols: str, max_hours: int | None = None, look_back: bool = False
    ) -> Timelines:
        """Add ``next``, a struct of the following row's timestamp and ``value_cols``.

        It is null if there is no such row within ``max_hours``. ``look_back`` adds a matching ``previous`` column.
        """
        time_col = self.order[0]
        offsets = {"next": 1, "previous": -1} if look_back else {"next": 1}

        def get_adjacent(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lead(struct(time_col, *value_cols), offset).over(window)
                for name, offset in offsets.items()
            }

        def add_adjacent(split: KeySplit) -> DataFrame:
            key_window = self._window()
            slice_window = self._window("_slice")
            if not split.is_hot:
                return split.rows.withColumns(get_adjacent(key_window))
            is_boundary = (
                lag(time_col).over(slice_window).isNull()
                | lead(time_col).over(slice_window).isNull()
            )
            sliced = self._sliced(split).withColumns(
                {**get_adjacent(slice_window), "_at_edge": is_boundary}
            )
            filled_cols = {
                name: coalesce(name, fallback)
                for name, fallback in get_adjacent(key_window).items()
            }
            boundary_rows = sliced.where("_at_edge").withColumns(filled_cols)
            return (
                sliced.where(~col("_at_edge"))
                .unionByName(boundary_rows)
                .drop("_slice", "_at_edge")
            )

        def apply_max_gap(name: str) -> Column:
            return when(
                F.abs(col(name)[time_col] - col(time_col)) <= hours(max_hours),
                col(name),
            )

        gap_limited_cols = (
            {} if max_hours is None else {name: apply_max_gap(name) for name in offsets}
        )
        return self._changed(
            lambda split: add_adjacent(split).withColumns(gap_limited_cols)
        )

    def runs(self, state: Column, head_size: int = 1) -> DataFrame:
        """Return one row per maximal run of a key's consecutive rows with the same ``state``, which must not be null.

        The result has the key, ``state``, ``n_rows``, ``head`` (the order columns of the run's first ``head_size``
        rows), ``last_at`` (the timestamp of its last row) and ``ended_at`` (the timestamp of the next row, if any).
        """

        def find_runs(split: KeySplit) -> DataFrame:
            if not split.is_hot:
                return self._runs_within(
                    split.rows.withColumn("state", state), head_size
                )
            partial_runs = self._runs_within(
                self._sliced(split).withColumn("state", state), head_size, "_slice"
            )
            is_boundary = (col("_position") == 1) | isnull("ended_at")
            merged_runs = self._joined_up(partial_runs.where(is_boundary), head_size)
            return (
                partial_runs.where(~is_boundary)
                .select(*merged_runs.columns)
                .unionByName(merged_runs)
            )

        columns = [*self.key, "state", "n_rows", "head", "last_at", "ended_at"]
        return union_all(find_runs(split).select(*columns) for split in self.parts)

    def _changed(self, transform: Callable[[KeySplit], DataFrame]) -> Timelines:
        return replace(
            self, parts=[replace(split, rows=transform(split)) for split in self.parts]
        )

    def _window(self, *slice_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.key, *slice_cols).orderBy(*self.order)

    def _sliced(self, split: KeySplit) -> DataFrame:
        return with_range_slices(split.rows, self.key, self.order)

    def _runs_within(
        self, df: DataFrame, head_size: int, *slice_cols: str
    ) -> DataFrame:
        """Find runs within each slice. Each starts at ``_position``; a slice's last run has a null ``ended_at``."""
        window = self._window(*slice_cols)
        time_col = self.order[0]
        sort_key = struct(*self.order)
        flagged = df.withColumns(
            {
                "_position": row_number().over(window),
                "_opens": ~lag("state").over(window).eqNullSafe(col("state")),
                "_closes": ~lead("state").over(window).eqNullSafe(col("state")),
                "_ahead": array(
                    sort_key,
                    *(
                        lead(sort_key, offset).over(window)
                        for offset in range(1, head_size)
                    ),
                ),
            }
        )

        # Only each run's first and last rows remain, so its last row is either the first row itself or the next one.
        def get_run_end_value(col_name: str, step: int = 0) -> Column:
            current_value, next_value = (
                lead(col_name, offset).over(window) for offset in (step, step + 1)
            )
            return when(col("_closes"), current_value).otherwise(next_value)

        run_stats = {
            "n_rows": (get_run_end_value("_position") - col("_position") + 1).cast(
                "bigint"
            ),
            "last_at": get_run_end_value(time_col),
            "ended_at": get_run_end_value(time_col, step=1),
        }
        run_starts = (
            flagged.where(col("_opens") | col("_closes"))
            .withColumns(run_stats)
            .where("_opens")
        )
        return run_starts.withColumn(
            "head", F.slice("_ahead", 1, col("n_rows").cast("int"))
        )

    def _joined_up(self, partial_runs: DataFrame, head_size: int) -> DataFrame:
        """Merge the first and last partial runs of all slices into complete runs."""
        window = Window.partitionBy(*self.key).orderBy("_slice", "_position")
        same_state = lag("state").over(window).eqNullSafe(col("state"))
        is_continuation = lag("ended_at").over(window).isNull() & same_state
        next_start = lead(self.order[0]).over(window)
        is_head_candidate = ~lag("_run", head_size).over(window).eqNullSafe(col("_run"))
        heads = flatten(collect_list("head"))
        return (
            partial_runs.withColumns(
                {
                    "_opens": ~is_continuation,
                    "ended_at": coalesce("ended_at", next_start),
                }
            )
            .withColumn("_run", count_if("_opens").over(window))
            .withColumn("head", when(is_head_candidate, col("head")))
            .groupBy(*self.key, "_run", "state")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.slice(sort_array(heads), 1, head_size).alias("head"),
                F.max("last_at").alias("last_at"),
                max_by("ended_at", "_slice").alias("ended_at"),
            )
            .drop("_run")
        )
