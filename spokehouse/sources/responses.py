"""Validate fetched responses before ingestion: each must have status 200 and a non-empty JSON array as its body."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, transform, when

from spokehouse.functions.json_values import array_length
from spokehouse.functions.times import day_of
from spokehouse.schemas import TableSpec

ACCEPTED = "accepted"
REJECTION_REASONS = BAD_STATUS, NOT_AN_ARRAY, EMPTY_ARRAY = (
    "bad_status",
    "not_an_array",
    "empty_array",
)

RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "feed": "string",
    "zone_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "status": "int",
    "body": "string",
}
"""Schema of an HTTP response. Feeds are fetched per zone, and rows with the same ``response_id`` are redeliveries."""

REJECTED_RESPONSES = TableSpec(
    "refused_responses",
    {**RESPONSE_COLUMNS, "verdict": "string", "run_date": "date"},
    key=("response_id", "run_date"),
    day_column="run_date",
)


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add each response's ``run_date``, its ``verdict`` and, if accepted, its ``n_records``.

    The verdict is 'bad_status', 'not_an_array', 'empty_array' or 'accepted'.
    """
    is_status_ok = col("status").eqNullSafe(200)

    def classify(size: Column) -> Column:
        verdict = (
            when(~is_status_ok, BAD_STATUS)
            .when(size.isNull(), NOT_AN_ARRAY)
            .when(size == 0, EMPTY_ARRAY)
            .otherwise(ACCEPTED)
        )
        return struct(verdict.alias("verdict"), when(size > 0, size).alias("n_records"))

    size = when(is_status_ok, array_length(col("body")))
    # The generator blocks predicate pushdown, so each body is parsed once regardless of how the verdict is used.
    return responses.select(
        "*",
        day_of("fetched_at").alias("run_date"),
        inline(transform(array(size), classify)),
    )


def is_accepted() -> Column:
    return col("verdict") == ACCEPTED


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return one verdict per response. Bodies are dropped before deduplication to avoid shuffling them."""
    verdicts = with_verdict(responses)
    return verdicts.select(
        "response_id", "feed", "zone_id", "fetched_at", "verdict", "n_records"
    ).distinct()
