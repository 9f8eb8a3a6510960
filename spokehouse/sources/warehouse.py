"""The six warehouse tables in one location, and SQL access to them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from spokehouse.operators.keyed import union_all
from spokehouse.schemas import WAREHOUSE_TABLES, TableSpec
from spokehouse.session import run_concurrently
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.tables import Database


class SqlConsole:
    """Runs SQL queries against the six warehouse tables, referenced by name or alias (case-insensitive)."""

    def __init__(
        self, spark: SparkSession, read_table: Callable[[TableSpec], DataFrame]
    ):
        self.spark = spark
        self._read = read_table

    def query(self, sql: str) -> DataFrame:
        for spec in WAREHOUSE_TABLES:
            table_df = self._read(spec)
            self.stage(spec.name, table_df)
            self.stage(spec.alias, table_df)
        return self.spark.sql(sql)

    def stage(self, name: str, source: DataFrame | str) -> None:
        """Create or replace a temporary view from a DataFrame or a SQL query."""
        (
            self.query(source) if isinstance(source, str) else source
        ).createOrReplaceTempView(name)


class Warehouse(Database):
    """The history tables and the star schema under one directory."""

    @classmethod
    def scratch_copy(cls, dataset: Dataset, *specs: TableSpec) -> Warehouse:
        """Create a scratch warehouse with the given tables copied from a dataset. Other tables start empty."""
        warehouse = cls.in_scratch(dataset.spark)
        warehouse.copy_from(dataset, specs)
        return warehouse

    def create_tables(self, specs: Sequence[TableSpec] = WAREHOUSE_TABLES) -> None:
        """Create any missing tables. Existing tables keep their rows."""
        for spec in specs:
            self.table(spec)

    def copy_from(
        self, dataset: Dataset, specs: Sequence[TableSpec] = WAREHOUSE_TABLES
    ) -> None:
        """Populate empty tables from the dataset's tables of the same name."""
        run_concurrently(
            self.spark,
            *(partial(self.table(spec).append, dataset[spec.name]) for spec in specs),
        )

    def parents_of(self, spec: TableSpec) -> dict[str, DataFrame]:
        """Map each foreign key column of a table to the parent table it references."""
        return {
            column: self.table(parent).read()
            for column, parent in spec.foreign_keys.items()
        }

    @property
    def sql(self) -> SqlConsole:
        return SqlConsole(self.spark, lambda spec: self.table(spec).read())

    def describe(self) -> DataFrame:
        """Return one row per table column with its data type, key membership and non-null count."""

        def profile_columns(spec: TableSpec) -> DataFrame:
            df = self.table(spec).read()
            column_stats = [
                struct(
                    lit(spec.name).alias("table_name"),
                    lit(name).alias("column_name"),
                    lit(data_type).alias("data_type"),
                    lit(name in spec.key).alias("in_key"),
                    count(name).alias("n_filled"),
                )
                for name, data_type in df.dtypes
            ]
            return df.agg(array(*column_stats).alias("columns")).select(
                inline("columns")
            )

        return union_all(map(profile_columns, WAREHOUSE_TABLES))
