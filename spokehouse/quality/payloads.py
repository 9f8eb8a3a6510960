"""Audits of raw payloads for issues the daily job silently ignores: unparseable values and conflicting records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    md5,
    struct,
    to_json,
)

from spokehouse.operators.keyed import union_all
from spokehouse.plans.history import PAYLOAD_ORDER
from spokehouse.sources.feeds import (
    DEFAULT_NETWORKS,
    REGISTER_FEED,
    REGISTER_FIELDS,
    Fields,
    Network,
    group_by_layout,
)
from spokehouse.sources.raw import RawFolder


def _parsed_feeds(
    raw: RawFolder, networks: Sequence[Network]
) -> Iterator[tuple[DataFrame, Fields, str]]:
    """Yield ``(records, fields, code_field)`` for the city register and for each feed layout."""
    yield raw.records([REGISTER_FEED], REGISTER_FIELDS), REGISTER_FIELDS, "code"
    for group in group_by_layout(networks):
        layout = group[0].layout
        yield raw.records(
            [network.feed for network in group], layout.fields
        ), layout.fields, layout.code


def field_completeness(
    raw: RawFolder, networks: Sequence[Network] = DEFAULT_NETWORKS
) -> DataFrame:
    """Compute the share of records with a non-null parsed value, per feed, day and declared field.

    Renamed or malformed fields silently load as null, which shows up here as a drop in completeness.
    """

    def count_non_nulls(records: DataFrame, fields: Fields) -> DataFrame:
        counts = (
            struct(lit(path).alias("field_name"), count(path).alias("n_readable"))
            for path in fields
        )
        daily = records.groupBy("feed", "run_date").agg(
            count("*").alias("n_records"), array(*counts).alias("all")
        )
        return daily.select("feed", "run_date", inline("all"), "n_records")

    field_counts = union_all(
        count_non_nulls(records, fields)
        for records, fields, _ in _parsed_feeds(raw, networks)
    )
    return field_counts.withColumn("share", col("n_readable") / col("n_records"))


def conflicting_records(
    raw: RawFolder, networks: Sequence[Network] = DEFAULT_NETWORKS
) -> DataFrame:
    """Return codes with conflicting values within a feed and day, with the payload position of the loaded record."""

    def hash_records(records: DataFrame, fields: Fields, code_field: str) -> DataFrame:
        values = struct(*(col(path).alias(path) for path in fields))
        return records.where(isnotnull(code_field)).select(
            "feed",
            "run_date",
            col(code_field).alias("code"),
            md5(to_json(values)).alias("variant"),
            *PAYLOAD_ORDER,
        )

    return (
        union_all(hash_records(*parsed) for parsed in _parsed_feeds(raw, networks))
        .groupBy("code", "feed", "run_date", "variant")
        .agg(count("*").alias("n"), F.max(struct(*PAYLOAD_ORDER)).alias("last"))
        .groupBy("code", "feed", "run_date")
        .agg(
            F.sum("n").alias("n_records"),
            count("*").alias("n_variants"),
            F.max("last").alias("loaded"),
        )
        .where(col("n_variants") > 1)
        .select("feed", "run_date", "code", "n_records", "n_variants", "loaded.*")
    )
