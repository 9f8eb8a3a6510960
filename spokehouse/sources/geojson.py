"""City maps: one GeoJSON FeatureCollection per city, stored as ``<folder>/<city code>.geojson``, one feature per line.

Spark's built-in writers cannot set file names, and their commit would rename one directory per city sequentially.
Tasks therefore write the documents through Arrow's file systems (local, HDFS, S3, GCS or Azure).
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    rtrim,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from spokehouse import files
from spokehouse.functions.json_values import STRICT_JSON
from spokehouse.operators.keyed import lookup_join, repartition_across_cores
from spokehouse.operators.running import with_rank
from spokehouse.schemas import empty_dataframe
from spokehouse.scratch import materialize

_HEADER_START = '{"type":"FeatureCollection","name":'
_HEADER_END = ',"features":['
_FOOTER = "]}"
_LINE_SCHEMA = """
    name string,
    geometry struct<coordinates: array<float>>,
    properties struct<station_id: string, name: string, bikes: int>
"""
_FEATURES_PER_BLOCK = 100

Batches = Iterator[pa.RecordBatch]


def write_city_maps(stations: DataFrame, folder: str) -> int:
    """Write each city's stations as Point features ordered by station id, and return the number of documents.

    ``stations`` has ``city_code``, ``station_id``, ``name``, ``bikes``, ``longitude`` and ``latitude``. The export
    overwrites any previous one, leaving the same contents as a fresh export. If a city no longer has stations, its
    last document is archived in ``<folder>.withdrawn``. A document's ``name`` is its city code; codes that are not
    safe as file names are hashed to form the file name.

    Sorting and serialisation are distributed across tasks even for the largest city. Each file has a single writer,
    but it only appends pre-serialised blocks of text.
    """
    spark = stations.sparkSession
    feature = struct(
        lit("Feature").alias("type"),
        struct(
            lit("Point").alias("type"),
            array("longitude", "latitude").alias("coordinates"),
        ).alias("geometry"),
        struct("station_id", "name", "bikes").alias("properties"),
    )
    line = to_json(feature, {"ignoreNullFields": "false"}).alias("line")
    blocks = (
        with_rank(materialize(stations), ["city_code"], ["station_id"], "number")
        .groupBy("city_code", ceil(col("number") / _FEATURES_PER_BLOCK).alias("block"))
        .agg(
            array_join(
                sort_array(collect_list(struct("number", line)))["line"], ",\n"
            ).alias("text")
        )
    )
    existing_cities = materialize(
        _select_headers(_read_parsed_lines(spark, folder)).select("city_code")
    )
    code = col("city_code")
    stem = when(code.rlike(r"\A[0-9A-Za-z]{1,32}\z"), code).otherwise(sha2(code, 256))
    return (
        repartition_across_cores(
            blocks.unionByName(existing_cities, allowMissingColumns=True).withColumn(
                "stem", stem
            ),
            ["stem"],
        )
        .sortWithinPartitions(code, "block")
        .select("stem", code, "text")
        .mapInArrow(_document_writer(files.to_uri(spark, folder)), "city_code string")
        .count()
    )


def _document_writer(folder_uri: str) -> Callable[[Batches], Batches]:
    """Build a writer that streams sorted blocks to files. Only complete files are published, so retries are safe."""

    def write_partition(batches: Batches) -> Batches:
        file_system, folder = FileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))
        file_system.create_dir(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        for (stem, city_code), blocks in groupby(
            rows, key=lambda row: (row["stem"], row["city_code"])
        ):
            text_blocks = (block["text"] for block in blocks if block["text"])
            if (first_block := next(text_blocks, None)) is None:
                file_system.create_dir(archive := f"{folder}.withdrawn")
                with suppress(FileNotFoundError):
                    file_system.move(
                        f"{folder}/{stem}.geojson",
                        f"{archive}/{stem}.{uuid.uuid4().hex}.geojson",
                    )
                continue
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as document:
                document.write(
                    f"{_HEADER_START}{json.dumps(city_code)}{_HEADER_END}\n{first_block}".encode()
                )
                for text in text_blocks:
                    document.write(f",\n{text}".encode())
                document.write(f"\n{_FOOTER}\n".encode())
            file_system.move(temp_path, f"{folder}/{stem}.geojson")
            yield pa.record_batch({"city_code": [city_code]})

    return write_partition


def read_city_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per exported feature, with its position in the document as ``feature_number``."""
    lines = materialize(_read_parsed_lines(spark, folder))
    features = with_rank(
        lines.where(isnotnull("parsed.geometry")),
        ["file"],
        ["split_start", "line"],
        "number",
    )
    coordinates = col("parsed.geometry.coordinates")
    return lookup_join(features, _select_headers(lines), ["file"], "inner").select(
        "city_code",
        col("number").cast("int").alias("feature_number"),
        "parsed.properties.*",
        coordinates[0].alias("longitude"),
        coordinates[1].alias("latitude"),
    )


def _select_headers(lines: DataFrame) -> DataFrame:
    return lines.select("file", col("parsed.name").alias("city_code")).dropna()


def _read_parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all document headers and features into a ``parsed`` column. Large documents are split across tasks."""
    if files.exists(spark, folder):
        lines = spark.read.text(files.escape_glob(folder), pathGlobFilter="*.geojson")
        lines = lines.select(
            "value", "_metadata.file_name", "_metadata.file_block_start"
        )
    else:
        lines = empty_dataframe(
            spark,
            {"value": "string", "file_name": "string", "file_block_start": "bigint"},
        )
    value = col("value")
    is_header = value.startswith(_HEADER_START)
    json_line = when(is_header, concat(value, lit(_FOOTER))).otherwise(
        rtrim(value, lit(","))
    )
    return lines.where(value != _FOOTER).select(
        col("file_name").alias("file"),
        col("file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line"),
        from_json(json_line, _LINE_SCHEMA, {**STRICT_JSON, "mode": "FAILFAST"}).alias(
            "parsed"
        ),
    )
