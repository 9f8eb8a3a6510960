"""Base class for streaming jobs.

Feed data can arrive arbitrarily late, so no job uses a watermark that would drop rows. State that grows over time is
stored in tables partitioned by date, and mutable state in tables sharded by station or city. A micro-batch reads and
writes only the dates and shards it affects.

Spark replays an interrupted micro-batch from the checkpoint, and every write is idempotent. A job can therefore be
stopped at any point and restarted without losing or duplicating rows.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.sources.tables import Database

SHARDS = 8
"""Default shard count for a job's own tables, unless the database overrides it."""


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint are stored under one database's directory."""

    name: str
    cache_batches = True
    """Whether to cache each micro-batch. Disable if it is read only once, or is narrow enough to rescan more cheaply."""

    def __init__(self, database: Database):
        self.database = database
        self.spark = database.spark

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the tables from one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to Spark, e.g. ``processingTime="1 minute"``."""
        writer = self.prepare(*streams).writeStream.foreachBatch(self._on_batch)
        writer = writer.option(
            "checkpointLocation", f"{self.database.location}/_checkpoints/{self.name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        query = self.start(*streams, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        # A micro-batch belongs to a cloned session, which has its own table cache and may have adaptive query
        # execution disabled. A global temp view exposes it to the session that owns the tables.
        view_name = f"{self.name}_{uuid.uuid4().hex}"
        (batch_df.persist() if self.cache_batches else batch_df).createGlobalTempView(
            view_name
        )
        try:
            self.apply(
                self.spark.table(
                    f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
                )
            )
        finally:
            batch_df.unpersist()
            self.spark.catalog.dropGlobalTempView(view_name)
