"""Download feeds. Requests run on the executors, so feeds with many zones are fetched in parallel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from http.client import HTTPException
from time import sleep, time_ns
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from spokehouse.operators.keyed import repartition_across_cores
from spokehouse.schemas import ddl
from spokehouse.scratch import materialize
from spokehouse.sources.responses import RESPONSE_COLUMNS

REQUEST_COLUMNS = {"feed": "string", "zone_id": "bigint", "url": "string"}

FetchResult = tuple[int | None, str | None]


def fetch_responses(
    requests: DataFrame, timeout_s: float = 30, attempts: int = 3, pause_s: float = 1
) -> DataFrame:
    """Download each ``url`` and return one response per request, including failures, for downstream validation.

    Response ids increase across runs. Responses are materialized in scratch storage before they are returned, so
    downstream steps do not repeat the requests.
    """
    download = make_downloader(timeout_s, attempts, pause_s)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                status, body = download(request.pop("url"))
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                yield pd.DataFrame(
                    [{**request, "fetched_at": now, "status": status, "body": body}]
                )

    return materialize(
        repartition_across_cores(_with_response_ids(requests)).mapInPandas(
            fetch, ddl(RESPONSE_COLUMNS)
        )
    )


def _with_response_ids(requests: DataFrame) -> DataFrame:
    """Assign each request an id based on its position within its partition, avoiding a sort."""
    index_columns = {
        "part": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    indexed = materialize(requests.select(*REQUEST_COLUMNS).withColumns(index_columns))
    # Start ids at the current time in nanoseconds. The clock advances faster than ids are used, so runs never overlap.
    next_id, offsets = time_ns(), []
    for partition_id, first_serial, n_requests in sorted(
        indexed.groupBy("part").agg(F.min("serial"), count("*")).collect()
    ):
        offsets.append((partition_id, next_id - first_serial))
        next_id += n_requests
    with_offsets = indexed.join(
        broadcast(
            requests.sparkSession.createDataFrame(offsets, "part int, shift bigint")
        ),
        "part",
    )
    return with_offsets.select(
        (col("serial") + col("shift")).alias("response_id"), *REQUEST_COLUMNS
    )


def make_downloader(
    timeout_s: float, attempts: int, pause_s: float
) -> Callable[[str], FetchResult]:
    """Build a function that fetches a URL and returns its status and body, both ``None`` if there is no response.

    Requests are retried with exponential backoff on no response, status 429 or a server error.
    """

    def send_request(url: str) -> FetchResult:
        try:
            try:
                response = urlopen(url, timeout=timeout_s)
            except HTTPError as http_error:
                response = http_error
            with response:
                # Local file URLs have no status code.
                return response.status or 200, response.read().decode(
                    "utf-8-sig", errors="replace"
                )
        except (OSError, HTTPException):
            return None, None

    def download(url: str) -> FetchResult:
        for attempt in range(attempts - 1):
            status, body = send_request(url)
            if status is not None and status != 429 and status < 500:
                return status, body
            sleep(pause_s * 2**attempt)
        return send_request(url)

    return download
