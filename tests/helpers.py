"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import math
import struct
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from spokehouse.equivalent_sql import equivalent_sql, expand_shared_subqueries
from spokehouse.schemas import STATION_HISTORY, ddl
from spokehouse.sources.datasets import TABLE_COLUMNS

DAY = dt.date(2024, 12, 2)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "struct<lon: double, lat: double>": pa.struct(
        [("lon", pa.float64()), ("lat", pa.float64())]
    ),
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def run_ahead(request, test, parameter, work):
    """Yield a dict mapping each selected value of a test parameter to a future for ``work(value)``.

    Small Spark jobs spend most of their time waiting, so several run concurrently. None outlives the context.
    """
    selected_values = (
        item.callspec.params[parameter]
        for item in request.session.items
        if item.function is test
    )
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            value: pool.submit(work, value) for value in dict.fromkeys(selected_values)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def day(offset):
    return DAY + dt.timedelta(days=offset)


def timestamp_at(**offset):
    return dt.datetime.combine(DAY, dt.time()) + dt.timedelta(**offset)


def arrow_table(columns, rows):
    """Build an Arrow table from tuples of all columns, or from dicts whose missing columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def make_df(spark, columns, rows):
    return spark.createDataFrame(arrow_table(columns, rows), ddl(columns))


def make_station_df(spark, stations):
    """Build one station history snapshot from dicts with an id and any other attributes."""
    return make_df(
        spark,
        STATION_HISTORY.columns,
        [{"code": "", "created_date": DAY, **row} for row in stations],
    )


def write_dataset(data_dir, tables, part="0"):
    """Add one Parquet file to every table of a dataset; tables without rows get an empty file."""
    for name, columns in TABLE_COLUMNS.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), table_dir / f"{part}.parquet"
        )
    return str(data_dir)


def to_multiset(rows):
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{v + 0.0:.9g}" if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    ), "(unexpected rows, missing rows)"


def run_duckdb(data_dir, sql):
    """Run SQL against a dataset in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        cursor = connection.execute(expand_shared_subqueries(sql))
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result_df, query, data_dir):
    columns, expected = run_duckdb(data_dir, equivalent_sql(query))
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def as_float32(value):
    return struct.unpack("f", struct.pack("f", value))[0]


def haversine_m(first, second):
    """Return the distance in metres between two longitude/latitude dicts, at their stored float32 precision."""
    lon1, lat1, lon2, lat2 = (
        math.radians(as_float32(point[name]))
        for point in (first, second)
        for name in ("longitude", "latitude")
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return math.floor(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(haversine))) + 0.5)


def edit_distance(first, second):
    previous = list(range(len(second) + 1))
    for i, char in enumerate(first, 1):
        current = [i]
        for j, other_char in enumerate(second, 1):
            current.append(
                min(
                    previous[j] + 1,
                    current[-1] + 1,
                    previous[j - 1] + (char != other_char),
                )
            )
        previous = current
    return previous[-1]


def partition_row_counts(df):
    """Return the row count of each non-empty partition."""
    return Counter(
        partition_id
        for (partition_id, *_) in df.select(spark_partition_id(), "*").collect()
    ).values()
