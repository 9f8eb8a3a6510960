"""Validation of incoming records, and strict ingestion that accepts or quarantines entire polls.

The functions take a mapping of feed name to raw records, with ``feed``, ``record_id`` and ``fetched_at`` columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from spokehouse.functions.times import day_of
from spokehouse.operators.constraints import TablePartition
from spokehouse.operators.keyed import lookup_join, union_all
from spokehouse.operators.skew import KeySplit, split_hot_keys
from spokehouse.schemas import TableSpec
from spokehouse.scratch import materialize
from spokehouse.session import run_concurrently
from spokehouse.sources.feeds import DEFAULT_NETWORKS, REGISTER_FEED
from spokehouse.sources.tables import ValidatedBatch, Database, StoredTable

# The fields that hold the code and the name in each feed.
IDENTITY_FIELDS = {
    **{
        network.feed: (network.layout.code, network.layout.name)
        for network in DEFAULT_NETWORKS
    },
    REGISTER_FEED: ("code", "nom"),
}
ACCEPTED, QUARANTINED = "accepted", "quarantined"
_POLL = ["feed", "fetched_at"]


def _identity_records(feeds: Mapping[str, DataFrame]) -> DataFrame:
    def select_identity_fields(feed: str, records: DataFrame) -> DataFrame:
        code, name = IDENTITY_FIELDS[feed]
        return records.select(
            *_POLL,
            "record_id",
            lit(code).alias("column_name"),
            col(code).alias("code"),
            col(name).alias("name"),
        )

    return union_all(
        select_identity_fields(feed, records) for feed, records in feeds.items()
    )


def _null_or_duplicate_codes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct records for each null or duplicate code in a poll."""
    key = ["code", *_POLL]

    def drop_unique_codes(split: KeySplit) -> DataFrame:
        # Nearly all codes are unique. Filter them out early so they skip the two shuffles of a distinct count.
        if split.is_hot:
            return split.rows
        with_counts = split.rows.withColumn(
            "_rows", count("*").over(Window.partitionBy(*key))
        )
        return with_counts.where((col("_rows") > 1) | isnull("code")).drop("_rows")

    return (
        union_all(map(drop_unique_codes, split_hot_keys(_identity_records(feeds), key)))
        .groupBy(*_POLL, "code")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("record_id").alias("n_records"),
            F.max("record_id").alias("last_record_id"),
        )
    )


def missing_codes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return records with a null code, the only feed field that the history tables require."""
    invalid_records = _identity_records(feeds).where(isnull("code"))
    return invalid_records.select(
        "feed", "record_id", "fetched_at", "column_name", "name"
    ).distinct()


def duplicate_codes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return codes duplicated within a poll. ``n_records`` is 1 for a redelivery and greater than 1 for a conflict."""
    return _null_or_duplicate_codes(feeds).where(
        isnotnull("code") & (col("n_rows") > 1)
    )


def validate_polls(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each poll's codes are non-null and unique. Redelivered records do not count as duplicates."""
    # Uses one scan and three aggregations, each with a partial aggregation before its shuffle.
    counts = (
        _identity_records(feeds)
        .select(*_POLL, "code", "record_id")
        .distinct()
        .groupBy(*_POLL, "code")
        .count()
    )
    poll_stats = counts.groupBy(*_POLL).agg(
        F.sum("count").alias("n_records"),
        F.sum(when(isnull("code"), col("count")).otherwise(0)).alias("n_null_codes"),
        count_if(isnotnull("code") & (col("count") > 1)).alias("n_repeated_codes"),
    )
    return poll_stats.withColumn(
        "accepted", (col("n_null_codes") == 0) & (col("n_repeated_codes") == 0)
    )


def ingest_with_quarantine(
    feeds: Mapping[str, DataFrame], database: Database
) -> DataFrame:
    """Write valid polls as 'accepted', and all records of invalid polls as 'quarantined' with a ``reason``.

    Both are ``outcome`` partitions of the feed's :func:`intake_table`, so records are read once for validation and
    once for writing. Returns the :func:`validate_polls` results with ``n_written``, each poll's record count in the
    accepted partition.
    """
    results = materialize(validate_polls(feeds))
    reason = concat_ws(
        " and ",
        when(col("n_null_codes") > 0, "null code"),
        when(col("n_repeated_codes") > 0, "repeated code"),
    )
    rejected_polls = results.where(~col("accepted")).select(
        *_POLL, reason.alias("reason")
    )
    outcome = when(isnull("reason"), ACCEPTED).otherwise(QUARANTINED)
    sizes = (
        results.groupBy("feed", day_of("fetched_at")).agg(F.sum("n_records")).collect()
    )

    def write_feed(feed: str, table: StoredTable) -> DataFrame:
        tagged = lookup_join(feeds[feed], rejected_polls, _POLL).withColumn(
            "outcome", outcome
        )
        table.add_missing(
            ValidatedBatch(
                tagged,
                {
                    TablePartition(day): size
                    for name, day, size in sizes
                    if name == feed
                },
            )
        )
        return table.read().where(col("outcome") == ACCEPTED).select(*_POLL)

    write_tasks = [
        partial(write_feed, feed, intake_table(database, feed, records))
        for feed, records in feeds.items()
    ]
    written = (
        union_all(run_concurrently(database.spark, *write_tasks))
        .groupBy(*_POLL)
        .count()
    )
    return results.join(written, _POLL, "left").select(
        *results.columns, zeroifnull("count").alias("n_written")
    )


def intake_table(database: Database, feed: str, records: DataFrame) -> StoredTable:
    """Return the ``intake_<feed>`` table, which has the schema of ``records`` plus ``reason`` and ``outcome``."""
    columns = {**dict(records.dtypes), "reason": "string", "outcome": "string"}
    spec = TableSpec(
        f"intake_{feed}",
        columns,
        ("record_id", "run_date"),
        day_column="run_date",
        split_by="outcome",
    )
    return database.table(spec)
