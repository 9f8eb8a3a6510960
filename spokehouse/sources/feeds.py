"""Configuration-driven feeds: adding a station network requires only a name, an id prefix and a field mapping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    format_string,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)

from spokehouse.functions import json_values
from spokehouse.functions.arrays import evaluate_once, literal_map
from spokehouse.functions.numbers import count_from_text
from spokehouse.functions.text import station_key
from spokehouse.schemas import ddl

Fields = Mapping[str, str]
"""A feed's record schema, mapping each dotted field path to its type ('string', 'int' or 'double')."""


@dataclass(frozen=True)
class StationLayout:
    """Maps each station attribute to its source field. Nested fields use dot notation."""

    code: str
    name: str
    city_name: str
    city_code: str | None
    """``None`` if the feed provides only the city name; the code is then looked up in the city history."""
    address: str | None
    longitude: str
    latitude: str
    status: str
    capacity: str
    free_docks: str
    bikes: str
    report_time: str

    @property
    def fields(self) -> Fields:
        string_fields = filter(
            None, (self.code, self.name, self.city_name, self.city_code, self.address)
        )
        return {
            **dict.fromkeys(string_fields, "string"),
            **dict.fromkeys((self.longitude, self.latitude), "double"),
            self.status: "string",
            **dict.fromkeys((self.capacity, self.free_docks, self.bikes), "int"),
            self.report_time: "string",
        }


@dataclass(frozen=True)
class Network:
    """A station feed. Its station ids have the format ``<id_prefix>-<code>``."""

    feed: str
    id_prefix: str
    layout: StationLayout


# Source field names for the two station feeds and the municipality register.
PARIS_LAYOUT = StationLayout(
    code="stationcode",
    name="name",
    city_name="nom_arrondissement_communes",
    city_code="code_insee_commune",
    address=None,
    longitude="coordonnees_geo.lon",
    latitude="coordonnees_geo.lat",
    status="is_installed",
    capacity="capacity",
    free_docks="numdocksavailable",
    bikes="numbikesavailable",
    report_time="duedate",
)
NANTES_LAYOUT = StationLayout(
    code="number",
    name="name",
    city_name="contract_name",
    city_code=None,
    address="address",
    longitude="position.lon",
    latitude="position.lat",
    status="status",
    capacity="bike_stands",
    free_docks="available_bike_stands",
    bikes="available_bikes",
    report_time="last_update",
)
REGISTER_FIELDS: Fields = {"code": "string", "nom": "string", "population": "int"}

PARIS = Network("paris", "PARIS", PARIS_LAYOUT)
NANTES = Network("nantes", "NANTES", NANTES_LAYOUT)
DEFAULT_NETWORKS = (PARIS, NANTES)
REGISTER_FEED = "communes"

# Provenance columns are preserved by every mapping so that the latest record can be identified.
_PROVENANCE_COLUMNS = (
    "feed",
    "fetched_at",
    "record_id",
    "response_id",
    "element_index",
)
_NUMBER_READERS = {"int": json_values.as_int, "double": json_values.as_double}


def group_by_layout(networks: Sequence[Network]) -> list[list[Network]]:
    """Group networks by layout so that each group needs only one scan, regardless of its size."""
    groups: dict[StationLayout, list[Network]] = {}
    for network in networks:
        groups.setdefault(network.layout, []).append(network)
    return list(groups.values())


def parse_records(payloads: DataFrame, fields: Fields) -> DataFrame:
    """Explode each JSON ``body`` into typed rows, keeping the other payload columns and adding ``element_index``.

    Undeclared fields are ignored, and non-object elements produce null fields. A body that is not a
    well-formed, non-empty JSON array fails the job.
    """
    elements, typed_fields = _parser_expressions(tuple(fields.items()))
    passthrough_columns = [name for name in payloads.columns if name != "body"]
    return payloads.select(*passthrough_columns, elements).select(
        *passthrough_columns, "element_index", *typed_fields
    )


@cache
def _parser_expressions(
    declared: tuple[tuple[str, str], ...],
) -> tuple[Column, list[Column]]:
    """Build the expressions that explode a body and cast its fields. Cached because they are slow to build."""
    fields = dict(declared)
    string_fields = [
        path.rpartition(".")[2] for path, data_type in declared if data_type == "string"
    ]
    error_msg = format_string(
        "the %s payload of %s is malformed or empty",
        "feed",
        col("run_date").cast("string"),
    )
    records = evaluate_once(
        json_values.parse_objects(
            json_values.quote_numbers(col("body"), string_fields), _parsed_type(fields)
        ),
        lambda parsed: when(array_size(parsed) > 0, parsed).otherwise(
            raise_error(error_msg)
        ),
    )
    return posexplode(records).alias("element_index", "_record"), _cast_fields(
        col("_record"), fields
    )


def _top_level_fields(fields: Fields) -> dict[str, str | Fields]:
    """Map each top-level field to its scalar type or, for a struct, to its nested fields."""
    schema: dict = {}
    for path, data_type in fields.items():
        name, _, inner_path = path.partition(".")
        schema[name] = (
            {**schema.get(name, {}), inner_path: data_type} if inner_path else data_type
        )
    return schema


def _parsed_type(schema: str | Fields) -> str:
    """Return the DDL type for parsing. Numbers use variant to accept and distinguish quoted and unquoted values."""
    if isinstance(schema, str):
        return "variant" if schema in _NUMBER_READERS else schema
    return f"struct<{ddl({name: _parsed_type(inner) for name, inner in _top_level_fields(schema).items()})}>"


def _cast_fields(record: Column, fields: Fields) -> list[Column]:
    def cast_field(value: Column, schema: str | Fields) -> Column:
        if not isinstance(schema, str):
            return struct(*_cast_fields(value, schema))
        return _NUMBER_READERS[schema](value) if schema in _NUMBER_READERS else value

    return [
        cast_field(record[name], schema).alias(name)
        for name, schema in _top_level_fields(fields).items()
    ]


def flatten_records(
    records: DataFrame, fields: Fields, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep_columns`` and the declared fields, aliasing nested fields to their leaf names."""
    return records.select(
        *keep_columns, *(col(path).alias(path.rpartition(".")[2]) for path in fields)
    )


def normalise_stations(records: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Map records from networks that share a layout to the warehouse column names, without correcting values.

    ``records`` must contain ``feed`` and ``run_date``. The result includes ``city_code`` only if the layout defines it.
    """
    (layout,) = {network.layout for network in networks}
    prefixes = literal_map({network.feed: network.id_prefix for network in networks})
    string_fields = {
        name for name, data_type in records.dtypes if data_type == "string"
    }

    def parse_count(path: str) -> Column:
        return count_from_text(col(path)) if path in string_fields else col(path)

    return records.select(
        *(name for name in _PROVENANCE_COLUMNS if name in records.columns),
        col("run_date").alias("created_date"),
        station_key(prefixes[col("feed")], col(layout.code)).alias("station_id"),
        col(layout.code).alias("code"),
        col(layout.name).alias("name"),
        col(layout.city_name).alias("city_name"),
        *([col(layout.city_code).alias("city_code")] if layout.city_code else []),
        (col(layout.address) if layout.address else lit(None).cast("string")).alias(
            "address"
        ),
        col(layout.longitude).cast("float").alias("longitude"),
        col(layout.latitude).cast("float").alias("latitude"),
        col(layout.status).alias("status"),
        parse_count(layout.capacity).alias("capacitty"),
        parse_count(layout.free_docks).alias("bicycle_docks_available"),
        parse_count(layout.bikes).alias("bicycle_available"),
        col(layout.report_time).alias("report_time"),
    )


def normalise_cities(records: DataFrame) -> DataFrame:
    """Map municipality register records to the warehouse column names. ``records`` must contain ``run_date``."""
    return records.select(
        *(name for name in _PROVENANCE_COLUMNS if name in records.columns),
        col("run_date").alias("created_date"),
        "code",
        col("nom").alias("name"),
        col("population").alias("nb_inhabitants"),
    )
