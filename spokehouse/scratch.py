"""Persist intermediate results, either in the cache for one step or in scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spokehouse import files

# Track the scratch folders created by this run and the folder backing each materialized DataFrame.
_scratch_folders: set[str] = set()
_folder_by_dataframe: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. That folder alone is removed when the application ends."""
    file_system, folder = files.get_fs_and_path(
        spark, f"{_checkpoint_root(spark)}/spokehouse-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    path = file_system.makeQualified(folder).toString()
    _scratch_folders.add(path)
    return path


def is_scratch(folder: str) -> bool:
    """Return whether :func:`create_scratch_folder` created the folder in this run. Data elsewhere is never deleted."""
    return folder in _scratch_folders


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back to truncate lineage and give Spark accurate size statistics."""
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.parquet(f"{folder}/rows")
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(
        files.escape_glob(f"{folder}/rows")
    )
    _folder_by_dataframe[materialized] = folder
    return materialized


def drop_materialized(materialized: DataFrame) -> None:
    """Delete the scratch table backing a :func:`materialize` result. The DataFrame must not be read afterwards."""
    file_system, folder = files.get_fs_and_path(
        materialized.sparkSession, _folder_by_dataframe.pop(materialized)
    )
    file_system.delete(folder, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows within a ``with`` block. Lineage is preserved, so partitions are recomputed after executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action within a ``with`` block instead of waiting for garbage collection.

    Use this for a sequence of steps that each materialize their result, to limit disk usage to the largest step.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
