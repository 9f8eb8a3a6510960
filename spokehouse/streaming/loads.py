"""Streaming loads for the history tables and the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    isnotnull,
    isnull,
    lit,
    make_date,
    month,
    struct,
    to_json,
)

from spokehouse.functions.times import day_of, parse_utc_timestamp
from spokehouse.operators.keyed import latest_per_key, union_all
from spokehouse.plans import history, star
from spokehouse.schemas import STATEMENT_HISTORY, STATION_DIM, STATION_FACTS, TableSpec
from spokehouse.scratch import cached
from spokehouse.session import run_concurrently
from spokehouse.sources import feeds
from spokehouse.sources.feeds import DEFAULT_NETWORKS, Network
from spokehouse.sources.raw import PAYLOAD_COLUMNS
from spokehouse.sources.responses import REJECTED_RESPONSES, is_accepted, with_verdict
from spokehouse.sources.tables import Database
from spokehouse.streaming.job import SHARDS, StreamJob

_ORIGIN_COLUMNS = {
    "fetched_at": "timestamp_ntz",
    "response_id": "bigint",
    "element_index": "int",
}

STATEMENT_ORIGINS = replace(
    STATEMENT_HISTORY,
    name="statement_origins",
    columns={**STATEMENT_HISTORY.columns, **_ORIGIN_COLUMNS},
    shards=SHARDS,
    alias=None,
)
RECORDS_WITHOUT_CODE = TableSpec(
    "records_without_code",
    {"feed": "string", **_ORIGIN_COLUMNS, "record": "string", "run_date": "date"},
    key=("response_id", "element_index", "run_date"),
    day_column="run_date",
)
LIVE_STATION_DIM = replace(
    STATION_DIM,
    name="live_station_dim",
    columns={
        **STATION_DIM.columns,
        "updated_at": "timestamp_ntz",
        "record_id": "bigint",
    },
    shards=SHARDS,
    alias=None,
)
UNPAIRED_ROWS = TableSpec(
    "unpaired_rows",
    {**STATEMENT_HISTORY.columns, "has_statement": "boolean", "city_id": "string"},
    key=STATEMENT_HISTORY.key,
    day_column="created_date",
)
STATION_REPORTS = TableSpec(
    "station_reports",
    {
        "station_id": "string",
        "reported_at": "timestamp_ntz",
        "bikes": "int",
        "day_of_year": "date",
    },
    key=("station_id", "reported_at", "bikes", "day_of_year"),
    day_column="day_of_year",
)


class StatementLoad(StreamJob):
    """Validates and parses a stream of responses, and upserts their statements into the statement history.

    ``statement_origins`` tracks the latest source record per station and date, so a late-arriving response cannot
    overwrite a newer one. Rejected responses and records with no station code are quarantined. Create the database
    with ``shards`` so that a micro-batch rewrites only the affected shards of each date in the history.
    """

    name = "statement_load"

    def __init__(
        self, database: Database, networks: Sequence[Network] = DEFAULT_NETWORKS
    ):
        super().__init__(database)
        self.networks = networks
        self.history = database.table(STATEMENT_HISTORY)
        self.origins = database.table(STATEMENT_ORIGINS)
        self.refused = database.table(REJECTED_RESPONSES)
        self.without_code = database.table(RECORDS_WITHOUT_CODE)

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return with_verdict(
            responses_df.where(
                col("feed").isin([network.feed for network in self.networks])
            )
        )

    def apply(self, batch_df: DataFrame) -> None:
        layout_groups = feeds.group_by_layout(self.networks)
        with ExitStack() as stack:
            parsed_dfs = [
                stack.enter_context(cached(self._parse(batch_df, group)))
                for group in layout_groups
            ]
            latest_df = self._note_winners(
                list(map(feeds.normalise_stations, parsed_dfs, layout_groups))
            )
            run_concurrently(
                self.spark,
                lambda: self.history.upsert(latest_df),
                lambda: self.refused.insert_missing(batch_df.where(~is_accepted())),
                lambda: self.without_code.insert_missing(
                    union_all(map(self._lacking_code, parsed_dfs, layout_groups))
                ),
            )

    def result(self) -> DataFrame:
        return self.history.read()

    def _note_winners(self, feed_dfs: Sequence[DataFrame]) -> DataFrame:
        """Upsert and return the latest record for each station and date present in the input."""
        order = list(_ORIGIN_COLUMNS)
        statements_df = union_all(
            history.to_statement_rows(df.dropna(subset="code"), keep=order)
            for df in feed_dfs
        )
        batch = self.origins.upsert_newest(statements_df, order)
        return self.origins.rivals(batch).join(
            batch.rows, list(STATEMENT_ORIGINS.key), "left_semi"
        )

    @staticmethod
    def _parse(batch_df: DataFrame, networks: Sequence[Network]) -> DataFrame:
        payloads_df = batch_df.where(
            is_accepted() & col("feed").isin([network.feed for network in networks])
        )
        return feeds.parse_records(
            payloads_df.select(*PAYLOAD_COLUMNS), networks[0].layout.fields
        )

    @staticmethod
    def _lacking_code(df: DataFrame, networks: Sequence[Network]) -> DataFrame:
        fields = [
            name
            for name in df.columns
            if name not in PAYLOAD_COLUMNS and name not in _ORIGIN_COLUMNS
        ]
        invalid_df = df.where(isnull(networks[0].layout.code)).withColumn(
            "record", to_json(struct(*fields))
        )
        return invalid_df.select(*RECORDS_WITHOUT_CODE.columns)


class StationDimLoad(StreamJob):
    """Upserts each station's latest record into the station dimension, regardless of arrival order.

    Each row tracks its source record, so the dimension is the only state the job needs.
    """

    name = "station_dim_load"
    cache_batches = False

    def __init__(self, database: Database):
        super().__init__(database)
        self.dimension = database.table(LIVE_STATION_DIM)

    def start_from(self, dim_df: DataFrame) -> None:
        """Seed missing stations from a batch-loaded dimension. Any streamed record supersedes a seeded row."""
        self.dimension.insert_missing(
            dim_df.withColumns({"updated_at": lit(None), "record_id": lit(None)})
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        df = records_df.dropna(subset="code").withColumnsRenamed(
            {"station_id": "id", "fetched_at": "updated_at"}
        )
        return df.select(*LIVE_STATION_DIM.columns)

    def apply(self, batch_df: DataFrame) -> None:
        order = ["updated_at", "record_id"]
        with cached(latest_per_key(batch_df, LIVE_STATION_DIM.key, order)) as latest_df:
            self.dimension.upsert_newest(latest_df, order)

    def result(self) -> DataFrame:
        return self.dimension.read().drop("record_id")


class FactJoin(StreamJob):
    """Appends a fact row as soon as a statement and the station row for the same date have both arrived.

    Unmatched rows are buffered indefinitely in ``unpaired_rows``. Unlike stream-stream join state, that table does not
    store rows that matched on arrival, and is read only for the dates in the micro-batch.
    """

    name = "fact_join"
    cache_batches = False

    def __init__(self, database: Database, cities: DataFrame):
        super().__init__(database)
        self.cities = cities
        self.facts = database.table(STATION_FACTS)
        self.unpaired = database.table(UNPAIRED_ROWS)

    def prepare(self, statements_df: DataFrame, stations_df: DataFrame) -> DataFrame:
        tagged_df = statements_df.withColumn("has_statement", lit(True))
        return tagged_df.unionByName(
            star.station_cities(stations_df), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame) -> None:
        join_keys = list(UNPAIRED_ROWS.key)
        days = {
            day for (day,) in batch_df.select("created_date").distinct().collect()
        } & set(self.unpaired.days())
        candidates_df = batch_df.unionByName(
            self.unpaired.read(days).join(batch_df, join_keys, "left_semi")
        )
        statements_df = candidates_df.where("has_statement").drop("city_id")
        stations_df = candidates_df.where(isnotnull("city_id")).select(
            *join_keys, "city_id"
        )
        is_match = isnotnull("has_statement") & isnotnull("city_id")
        with cached(statements_df.join(stations_df, join_keys, "full")) as joined_df:
            self.facts.insert_missing(
                star.to_fact_rows(
                    star.filter_known_cities(joined_df.where(is_match), self.cities)
                )
            )
            self.unpaired.insert_missing(joined_df.where(~is_match))

    def result(self) -> DataFrame:
        return self.facts.read()


class DistinctReports(StreamJob):
    """Appends each distinct station report once, deduplicating across polls with no time limit.

    A feed can send arbitrary report times, so reports are partitioned by day of year, encoded as a date in the leap
    year 2000. This caps the partition count at 366 while still limiting a micro-batch to a few partitions.
    """

    name = "distinct_reports"

    def __init__(self, database: Database):
        super().__init__(database)
        self.reports = database.table(STATION_REPORTS)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        reported_at = parse_utc_timestamp(col("report_time")).alias("reported_at")
        return records_df.select(
            "station_id", reported_at, col("bicycle_available").alias("bikes")
        )

    def apply(self, batch_df: DataFrame) -> None:
        day = day_of("reported_at")
        day_of_year = make_date(lit(2000), month(day), dayofmonth(day))
        self.reports.insert_missing(
            batch_df.dropna().withColumn("day_of_year", day_of_year)
        )

    def result(self) -> DataFrame:
        return self.reports.read().drop("day_of_year")
