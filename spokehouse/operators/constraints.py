"""Table constraints that Parquet does not enforce: column types, NOT NULL, unique keys and foreign keys."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    nanvl,
    when,
)

from spokehouse.functions.numbers import INTEGRAL_DECIMAL_TYPE
from spokehouse.functions.times import today
from spokehouse.operators.keyed import lookup_join
from spokehouse.schemas import TableSpec

CAST_ERROR_COLUMN = "_unreadable"


class TablePartition(NamedTuple):
    """The smallest unit of a table that is read or rewritten. A field is ``None`` if it is not a partition key."""

    day: dt.date | None
    shard: int | None = None


class BatchValidationError(ValueError):
    """Raised when a batch violates a table constraint. No rows from the batch have been written."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"batch for {table} rejected: {reason}")
        self.table = table
        self.reason = reason


def conform_to_schema(
    df: DataFrame, spec: TableSpec, run_date: dt.date | None = None
) -> DataFrame:
    """Cast and reorder columns to the table schema, matching names case-insensitively.

    Columns that default to the run date may be omitted; explicit nulls are not defaulted. Fractional counts are
    rounded half away from zero, and NaN becomes null. If any type differs, a trailing ``CAST_ERROR_COLUMN`` names the
    first column in each row that failed to cast, for :func:`validate` to report.
    """
    if [column for column in df.dtypes if column[0] != CAST_ERROR_COLUMN] == list(
        spec.columns.items()
    ):
        return df
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    output_cols, cast_errors = [], []
    for name, data_type in spec.columns.items():
        source = col(name)
        source_type = source_types.get(name, data_type)
        if name not in source_types:
            if name not in spec.defaults_to_run_date:
                raise BatchValidationError(spec.name, f"column {name} is missing")
            source = lit(run_date or today())
        if source_type == data_type:
            output_cols.append(source.alias(name))
            continue
        if data_type == "int" and source_type in ("float", "double"):
            source = nanvl(source, lit(None))
        cast_value = (
            source.try_cast(INTEGRAL_DECIMAL_TYPE) if data_type == "int" else source
        ).try_cast(data_type)
        output_cols.append(cast_value.alias(name))
        cast_errors.append(when(source.isNotNull() & cast_value.isNull(), name))
    try:
        return df.select(
            *output_cols,
            *([coalesce(*cast_errors).alias(CAST_ERROR_COLUMN)] if cast_errors else []),
        )
    except AnalysisException as exc:
        raise BatchValidationError(spec.name, str(exc).splitlines()[0]) from exc


def flag_orphans(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    flag_col: str,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose foreign key ``column`` has no matching ``id`` in ``parent``.

    Pass ``may_be_hot=False`` for unskewed keys to use a plain join, which can exploit bucketing on both sides.
    """
    parent_keys = parent.select(col("id").alias(column), lit(True).alias("_known"))
    joined = (
        lookup_join(df, parent_keys, [column])
        if may_be_hot
        else df.join(parent_keys, column, "left")
    )
    return joined.withColumn(flag_col, isnull("_known")).drop("_known")


def validate(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    shard: Column,
    allow_duplicates: bool = False,
) -> dict[TablePartition, int]:
    """Check a conformed DataFrame against all constraints in one query and return row counts per day and ``shard``.

    ``parents`` maps each foreign key column to be checked to its parent table. ``allow_duplicates`` skips the
    uniqueness check and its shuffle, for callers that deduplicate afterwards.
    """
    row_violations = {f"null {name}": isnull(name) for name in spec.required}
    if CAST_ERROR_COLUMN in df.columns:
        row_violations |= {
            f"unreadable {name}": col(CAST_ERROR_COLUMN) == name
            for name in spec.columns
        }
    violations = {label: col(label) for label in row_violations}
    flagged = df.withColumns({"_rows": lit(1), **row_violations})
    if not allow_duplicates:
        key_violations = (bool_or(label).alias(label) for label in row_violations)
        flagged = flagged.groupBy(*spec.key).agg(
            count("*").alias("_rows"), *key_violations
        )
        violations["more than one row"] = col("_rows") > 1
    for column, parent in parents.items():
        flagged = flag_orphans(
            flagged,
            column,
            parent,
            f"_orphan_{column}",
            may_be_hot=column != spec.bucket_column,
        )
        violations[f"unknown {column}"] = col(f"_orphan_{column}")

    day = col(spec.day_column) if spec.day_column else lit(None).cast("date")
    violation_counts = [
        count_if(violation).alias(label) for label, violation in violations.items()
    ]
    by_partition = flagged.groupBy(day.alias("_day"), shard.alias("_shard"))
    partition_stats = by_partition.agg(
        F.sum("_rows").alias("n_rows"), *violation_counts
    ).collect()

    totals = {
        label: sum(summary[label] for summary in partition_stats)
        for label in violations
    }
    if any(totals.values()):
        raise BatchValidationError(
            spec.name,
            "; ".join(f"{n} key(s) with {label}" for label, n in totals.items() if n),
        )
    return {
        TablePartition(summary["_day"], summary["_shard"]): summary.n_rows
        for summary in partition_stats
    }
