"""Keyed Parquet tables in the Spark catalog, with validated upserts.

Parquet has no ``MERGE``, so an upsert rewrites the partitions affected by its batch. Spark stages this dynamic
partition overwrite and commits it only after the job succeeds, so a failed load leaves the existing rows intact.
Assumes a single writer per table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, pmod, xxhash64

from spokehouse import files
from spokehouse.functions.times import is_in_dates
from spokehouse.operators.constraints import (
    CAST_ERROR_COLUMN,
    TablePartition,
    conform_to_schema,
    validate,
)
from spokehouse.operators.keyed import latest_per_key, upsert_rows, disable_broadcast
from spokehouse.schemas import TableSpec, ddl, empty_dataframe
from spokehouse.scratch import cached, is_scratch, materialize, create_scratch_folder

# Spark truncates an unpartitioned table before overwriting it, so tables with no date column get a constant partition.
_EDITION, _CURRENT = "edition", "current"
_SHARD = "shard"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class ValidatedBatch:
    """Rows that satisfy a table's constraints, with row counts per partition."""

    rows: DataFrame
    sizes: Mapping[TablePartition, int]

    @property
    def days(self) -> list[dt.date]:
        return sorted({partition.day for partition in self.sizes if partition.day})

    @property
    def n_rows(self) -> int:
        return sum(self.sizes.values())

    @property
    def is_scattered(self) -> bool:
        """Whether the batch spans enough partitions to justify rebalancing before a write.

        Each task writes one file per partition it holds. A few extra files are cheaper than a shuffle.
        """
        return len(self.sizes) > 7


class StoredTable:
    """An external table, partitioned by its date column if it has one. Obtain it via :meth:`Database.table`."""

    def __init__(self, database: Database, spec: TableSpec):
        self.database = database
        self.spark = database.spark
        self.spec = spec
        self.identifier = f"`{database.name}`.`{spec.name}`"
        self.location = f"{database.location}/{spec.name}"
        self.shards = (database.shards or spec.shards) if spec.bucket_column else None
        self._buckets = (
            database.buckets if spec.bucket_column and spec.bucketed else None
        )
        self._partition = spec.day_column or _EDITION
        self._levels = list(
            filter(None, [self._partition, spec.split_by, self.shards and _SHARD])
        )

    def create(self) -> None:
        """Create the table if it does not exist, and register existing partition directories in the catalog."""
        columns = {**dict.fromkeys(self._levels, "string"), **self.spec.columns}
        bucketing = (
            f"CLUSTERED BY ({self.spec.bucket_column}) INTO {self._buckets} BUCKETS"
            if self._buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({ddl(columns)}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(self._levels)}) "
            f"{bucketing} LOCATION {_quote_sql_string(self.location)}"
        )
        if partition_dirs := files.sizes(
            self.spark, self.location, self._any_partition()
        ):
            clauses = " ".join(map(_partition_clause, partition_dirs))
            self.spark.sql(f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {clauses}")

    def days(self) -> list[dt.date]:
        """Return the partition dates in ascending order, using only catalog metadata."""
        return sorted({partition.day for partition in self._partitions().values()})

    def data_files(self) -> dict[str, TablePartition]:
        """Map each data file's table-relative path to its partition. Every write produces new file names."""
        paths = files.sizes(
            self.spark, self.location, f"{self._any_partition()}/[^_.]*"
        )
        return {path: self._cell(path) for path in paths}

    def shard(self) -> Column:
        """Return an expression for a row's shard id, which is null for an unsharded table."""
        shard_id = (
            pmod(xxhash64(self.spec.bucket_column), lit(self.shards))
            if self.shards
            else lit(None)
        )
        return shard_id.cast("int")

    def read(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Read all rows, or only the given date partitions. A table with no date column is always read in full."""
        # Spark computes a table's size from its files, and so can auto-broadcast it, only when it prunes partitions.
        partition_filter = isnotnull(self._partition)
        if days is not None and self.spec.day_column:
            partition_filter = is_in_dates(self.spec.day_column, days)
        return (
            self.spark.table(self.identifier)
            .where(partition_filter)
            .select(*self.spec.columns)
        )

    def newest_snapshot(self) -> DataFrame:
        return self.read(self.days()[-1:])

    def upsert(
        self,
        df: DataFrame,
        *,
        run_date: dt.date | None = None,
        parents: Mapping[str, DataFrame] | None = None,
    ) -> list[dt.date]:
        """Insert new rows, fully replace existing rows with the same key, and return the affected dates.

        Any constraint violation rejects the entire batch. See :meth:`checked` for the arguments.
        """
        with cached(conform_to_schema(df, self.spec, run_date)) as conformed_df:
            batch = self.checked(conformed_df, parents=parents)
            self.merge(batch)
        return batch.days

    def upsert_newest(self, df: DataFrame, order: Sequence[str]) -> ValidatedBatch:
        """Keep the latest row per key by ``order`` across incoming and existing rows; return the validated batch."""
        batch = self.checked(df, allow_repeats=True)
        if batch.n_rows:
            latest_df = latest_per_key(
                self.rivals(batch).unionByName(batch.rows), self.spec.key, order
            )
            self._write(latest_df, overwrite=True, regroup=batch.is_scattered)
        return batch

    def insert_missing(self, df: DataFrame) -> list[dt.date]:
        """Deduplicate and append rows whose key is not in the table yet; return the batch's dates.

        Rows that share a key must be exact duplicates.
        """
        batch = self.checked(df, allow_repeats=True)
        self.add_missing(batch)
        return batch.days

    def checked(
        self,
        df: DataFrame,
        *,
        run_date: dt.date | None = None,
        parents: Mapping[str, DataFrame] | None = None,
        allow_repeats: bool = False,
    ) -> ValidatedBatch:
        """Conform rows to the table schema and validate its constraints; raise ``BatchValidationError`` on failure.

        ``run_date`` fills in a missing date column, and ``parents`` holds the tables referenced by foreign keys. The
        DataFrame is recomputed on write, so cache it if it is expensive.
        """
        conformed_df = conform_to_schema(df, self.spec, run_date)
        row_counts = validate(
            conformed_df, self.spec, parents or {}, self.shard(), allow_repeats
        )
        return ValidatedBatch(conformed_df.drop(CAST_ERROR_COLUMN), row_counts)

    def rivals(self, batch: ValidatedBatch) -> DataFrame:
        """Read the existing rows in the batch's partitions, which are the only ones that can share a key with it.

        Spark propagates their date filter to the batch side, so batch rows with new dates skip the join.
        """
        return self.read_cells(lambda partition: partition in batch.sizes)

    def read_cells(self, predicate: Callable[[TablePartition], bool]) -> DataFrame:
        """Read the date and shard partitions that match ``predicate``, without opening any other files."""
        partitions = set(filter(predicate, self._partitions().values()))
        if not partitions:
            return empty_dataframe(self.spark, self.spec.columns)
        days = {partition.day for partition in partitions}
        if not self.shards:
            return self.read(days)
        in_list = ", ".join(
            f"'{partition.day or _CURRENT}/{partition.shard}'"
            for partition in partitions
        )
        df = self.spark.table(self.identifier).where(
            f"concat({self._partition}, '/', {_SHARD}) IN ({in_list})"
        )
        if self.spec.day_column:
            df = df.where(is_in_dates(self.spec.day_column, days))
        return df.select(*self.spec.columns)

    def merge(self, batch: ValidatedBatch) -> None:
        """Run the write step of :meth:`upsert` on a validated batch."""
        if batch.n_rows:
            self.replace_partitions(
                upsert_rows(self.rivals(batch), batch.rows, self.spec.key)
            )

    def add_missing(self, batch: ValidatedBatch) -> None:
        """Run the write step of :meth:`insert_missing` on a validated batch."""
        if batch.n_rows:
            new_df = batch.rows.distinct().join(
                disable_broadcast(self.rivals(batch)), list(self.spec.key), "left_anti"
            )
            self._write(new_df, overwrite=False, regroup=batch.is_scattered)

    def log(self, batch: ValidatedBatch) -> None:
        """Append a batch without checking existing rows. The table's readers must tolerate duplicates."""
        self._write(batch.rows, overwrite=False, regroup=batch.is_scattered)

    def append(self, df: DataFrame) -> None:
        """Append rows already known to be valid and new, such as a copy of another table."""
        self._write(df, overwrite=False)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, whose rows must already be valid.

        A table with only the constant partition is overwritten in full.
        """
        self._write(df, overwrite=True)

    def compact(self, days: Iterable[dt.date] | None = None) -> None:
        """Compact the small files left by frequent appends, for the given dates or the whole table."""
        self.replace_partitions(self.read(days))

    def rewrite(self, df: DataFrame, days: Sequence[dt.date] | None = None) -> None:
        """Overwrite the given dates, or the whole table, with ``df`` and drop any partitions left empty."""
        batch = self.checked(materialize(df), allow_repeats=True)
        self.replace_partitions(batch.rows)
        self._drop(
            lambda partition: (days is None or partition.day in days)
            and partition not in batch.sizes
        )

    def drop_days(self, days: Sequence[dt.date]) -> None:
        """Drop date partitions from the catalog and table directory. See :meth:`Database.retire` for file handling."""
        self._drop(lambda partition: partition.day in days)

    def marks(self) -> list[str]:
        """List the markers written by :meth:`mark` since the table was last overwritten.

        Applies only to unsharded tables with no date column.
        """
        marker_files = files.sizes(
            self.spark, f"{self.location}/{_EDITION}={_CURRENT}", "_MARK_*"
        )
        return [name.removeprefix("_MARK_") for name in marker_files]

    def mark(self, marker: str) -> None:
        files.touch(self.spark, f"{self.location}/{_EDITION}={_CURRENT}/_MARK_{marker}")

    def _drop(self, predicate: Callable[[TablePartition], bool]) -> None:
        if names := [
            name
            for name, partition in self._partitions().items()
            if predicate(partition)
        ]:
            self.database.retire([f"{self.spec.name}/{name}" for name in names])
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP IF EXISTS {', '.join(map(_partition_clause, names))}"
            )

    def _partitions(self) -> dict[str, TablePartition]:
        return {
            name: self._cell(name)
            for (name,) in self.spark.sql(
                f"SHOW PARTITIONS {self.identifier}"
            ).collect()
        }

    def _any_partition(self) -> str:
        return "/".join(f"{col}=*" for col in self._levels)

    def _cell(self, path: str) -> TablePartition:
        values = _partition_values(path)
        day = (
            dt.date.fromisoformat(values[self.spec.day_column])
            if self.spec.day_column
            else None
        )
        return TablePartition(day, int(values[_SHARD]) if self.shards else None)

    def _write(self, df: DataFrame, overwrite: bool, regroup: bool = True) -> None:
        # insertInto resolves columns by position, with the partition columns last.
        data_cols = [name for name in self.spec.columns if name not in self._levels]
        derived_cols = {_EDITION: lit(_CURRENT), _SHARD: self.shard().cast("string")}
        output_df = df.select(
            *data_cols,
            *(derived_cols.get(col, F.col(col)).alias(col) for col in self._levels),
        )
        if self._buckets:
            # Use one task per bucket so that each partition gets one file per bucket.
            output_df = output_df.repartition(self._buckets, self.spec.bucket_column)
        elif regroup:
            # Rebalance to get a few well-sized files per partition while still splitting large partitions across tasks.
            output_df = output_df.hint(
                "rebalance",
                *(self.spec.key if self._levels == [_EDITION] else self._levels),
            )
        output_df.write.insertInto(self.identifier, overwrite=overwrite)


def _partition_values(path: str) -> dict[str, str]:
    return dict(segment.split("=") for segment in path.split("/") if "=" in segment)


def _partition_clause(name: str) -> str:
    return f"PARTITION ({', '.join(f'{col} = {_quote_sql_string(value)}' for col, value in _partition_values(name).items())})"


class Database:
    """A set of tables under one directory. The catalog database ``name`` defaults to one derived from the location.

    ``buckets`` is the bucket count for station tables (by station id) and city tables (by city id). Bucketing lets
    joins, aggregations and windows on those ids avoid a shuffle. ``shards`` is the number of hash partitions per date
    on the same ids, so a small batch rewrites only the affected shards. Both counts can only be set while the
    directory has no tables, and are persisted there as marker files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        buckets: int | None = None,
        shards: int | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.name = (
            name
            or f"spokehouse_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self._tables: dict[str, StoredTable] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_quote_sql_string(self.location)}"
        )
        self.buckets = self._settle("buckets", buckets)
        self.shards = self._settle("shards", shards)

    @classmethod
    def in_scratch(cls, spark: SparkSession, shards: int | None = None) -> Self:
        """Create an empty temporary database that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark), shards=shards)

    def table(self, spec: TableSpec) -> StoredTable:
        """Return a table, creating an empty one if it does not exist."""
        if spec.name not in self._tables:
            table = StoredTable(self, spec)
            table.create()
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def retire(self, folders: Iterable[str]) -> None:
        """Delete or archive folders within the database.

        A scratch database was created by this run, so its folders are deleted. Any other database is user-owned, so
        its folders are moved to ``_dropped``, where they can be restored or purged.
        """
        archive_dir = f"{self.location}/_dropped/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        for folder in folders:
            file_system, path = files.get_fs_and_path(
                self.spark, f"{self.location}/{folder}"
            )
            if is_scratch(self.location):
                file_system.delete(path, True)
            elif file_system.exists(path):
                files.move(
                    self.spark, f"{self.location}/{folder}", f"{archive_dir}/{folder}"
                )

    def _settle(self, setting: str, requested: int | None) -> int | None:
        prefix = f"_{setting.upper()}_"
        marker_files = files.sizes(self.spark, self.location, f"{prefix}*")
        persisted = next(
            (int(marker.removeprefix(prefix)) for marker in marker_files), None
        )
        if requested in (None, persisted):
            return persisted
        if requested < 1:
            raise ValueError(f"the number of {setting} must be positive")
        has_tables = any(
            not table.isTemporary for table in self.spark.catalog.listTables(self.name)
        )
        if has_tables or files.sizes(self.spark, self.location, "[^_.]*"):
            raise ValueError(
                f"{self.location} is in use, so its number of {setting} cannot be changed"
            )
        files.touch(self.spark, f"{self.location}/{prefix}{requested}")
        return requested
