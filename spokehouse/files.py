"""File system operations missing from the PySpark API. They work on any file system that Spark supports."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MAX_FILES_CHECKED_ON_DRIVER = 200


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but percent-encoded, as libraries other than Hadoop expect."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each entry matching a glob pattern, keyed by its path relative to ``folder``."""
    file_system, hadoop_path = get_fs_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
        for status in file_system.globStatus(hadoop_path) or ()
    }


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to a path that does not exist yet, on the same file system."""
    file_system, target = get_fs_and_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(get_fs_and_path(spark, path)[1], target):
        raise OSError(f"{path} could not be moved to {new_path}")


def has_empty_file(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Check whether any file matching a glob pattern is empty. Large listings are checked with a Spark job."""
    glob = f"{escape_glob(folder)}/{pattern}"
    file_system, hadoop_path = get_fs_and_path(spark, glob)
    statuses = file_system.globStatus(hadoop_path) or ()
    if len(statuses) <= _MAX_FILES_CHECKED_ON_DRIVER:
        return not all(status.getLen() for status in statuses)
    return spark.read.format("binaryFile").load(glob).where("length > 0").count() < len(
        statuses
    )
