"""Tests for response validation and feed record parsing. All response bodies, valid or malformed, are synthetic."""

import datetime as dt
import json
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, struct

from spokehouse.functions.numbers import count_from_text
from spokehouse.functions.text import is_valid_city_code
from spokehouse.functions.times import parse_utc_timestamp, parse_local_date
from spokehouse.quality.feed_health import schema_drift
from spokehouse.sources import feeds
from spokehouse.sources.datasets import TABLE_COLUMNS
from spokehouse.sources.responses import validate_responses
from tests.helpers import DAY, assert_same_rows, timestamp_at, make_df


def responses(spark, bodies, status=200):
    rows = [
        (response_id, "paris", 1, timestamp_at(), status, body)
        for response_id, body in enumerate(bodies)
    ]
    return make_df(spark, TABLE_COLUMNS["feed_responses"], rows)


def parse_body(spark, body, fields):
    payloads = make_df(
        spark,
        {"feed": "string", "run_date": "date", "body": "string"},
        [("paris", DAY, body)],
    )
    return feeds.parse_records(payloads, fields)


def evaluate(spark, column_fn, texts):
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts]).select(
        "text", column_fn(col("text"))
    )
    return dict(df.collect())


def reference_verdict(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "not_an_array", None
    if not isinstance(value, list):
        return "not_an_array", None
    return ("accepted", len(value)) if value else ("empty_array", None)


@pytest.mark.parametrize(
    "middle", ['"\\u00e9", true', '{"\\u00e9": true}'], ids=["mixed", "objects only"]
)
def test_response_validation_matches_strict_json_parser(spark, middle):
    valid_body = ' [{"a": "x\\"]", "a": [1.50, -2e3, null]}, ' + middle + ",\n{}] "
    rng = random.Random(3)
    corrupted = [
        valid_body[:pos]
        + rng.choice(["", *"[]{},:\"'\\0e-. \tN"])
        + valid_body[pos + rng.randint(0, 2) :]
        for pos in rng.choices(range(len(valid_body)), k=3000)
    ]
    truncated = [valid_body[:length] for length in range(len(valid_body))]
    edge_cases = [
        None,
        "[]",
        "null",
        '""',
        "[1]]",
        "[1],[2]",
        "[1],[2]]",
        "['a']",
        "[NaN]",
        "[1,]",
        "[01]",
        "/**/[1]",
    ]
    suffixed = [
        f"[{{}}]{suffix}"
        for suffix in ("}", "}}", ',"x":[{}]', '},"parts":{"x":[{}]', '},"x":{"y":1')
    ]
    bodies = [valid_body, *corrupted, *truncated, *edge_cases, *suffixed]
    results = validate_responses(responses(spark, bodies)).collect()
    assert {
        bodies[row.response_id]: (row.verdict, row.n_records) for row in results
    } == {body: reference_verdict(body) for body in bodies}


@pytest.mark.parametrize("status", [None, 201, 503])
def test_rejects_valid_body_with_non_200_status(spark, status):
    (result,) = validate_responses(responses(spark, ["[1]"], status)).collect()
    assert (result.verdict, result.n_records) == ("bad_status", None)


def test_preserves_raw_text_and_casts_numbers_strictly(spark):
    cases = {
        "7": ("7", 7, 7.0),
        "-0": ("-0", 0, 0.0),
        "7.10": ("7.10", 7, 7.1),
        "-2.5": ("-2.5", -3, -2.5),
        "1e2": ("1e2", 100, 100.0),
        "25e-1": ("25e-1", 3, 2.5),
        "0.000123": ("0.000123", 0, 0.000123),
        "48.865983000000004": ("48.865983000000004", 49, 48.865983000000004),
        "99999999999999999999": ("99999999999999999999", None, 1e20),
        "1e999": ("1e999", None, None),
        "2147483647": ("2147483647", 2147483647, 2147483647.0),
        "2147483647.5": ("2147483647.5", None, 2147483647.5),
        '"007"': ("007", 7, 7.0),
        '"0.49999999999999999999"': ("0.49999999999999999999", 0, 0.5),
        '"1e2"': ("1e2", None, None),
        '"1234567890"': ("1234567890", None, None),
        '"12\\n"': ("12\n", None, None),
        '"~12~"': ("~12~", None, None),
        '"\\u00e9\\"\\\\"': ('é"\\', None, None),
        '""': ("", None, None),
        "true": ("true", None, None),
        '{"k":["5~",1.0]}': ('{"k":["5~",1.0]}', None, None),
        '{"a":["]"],"s":1.5}': ('{"a":["]"],"s":1.5}', None, None),
        "null": (None, None, None),
    }
    body = (
        "["
        + ",".join(
            f'{{"s": {value}, "i": {value}, "d": {value}, "S": 1}}' for value in cases
        )
        + "]"
    )
    records = parse_body(
        spark, body, {"s": "string", "i": "int", "d": "double"}
    ).orderBy("element_index")
    assert [(row.s, row.i, row.d) for row in records.collect()] == list(cases.values())


def test_non_object_elements_have_null_fields(spark):
    records = parse_body(
        spark,
        '[5, null, "{\\"code\\": \\"1\\"}", [{"code": "1"}], {}]',
        feeds.REGISTER_FIELDS,
    )
    assert_same_rows(
        records.select("code", "nom", "population"), [(None, None, None)] * 5
    )


def test_long_values_are_not_truncated(spark):
    name = 'é"\\' * 300_000
    assert (
        parse_body(spark, json.dumps([{"nom": name}]), feeds.REGISTER_FIELDS)
        .first()
        .nom
        == name
    )


def test_new_network_requires_only_configuration(spark):
    layout = replace(
        feeds.NANTES_LAYOUT,
        code="uid",
        longitude="x",
        latitude="geo.wgs.y",
        bikes="stock.bikes",
    )
    body = (
        '[{"uid": 4, "x": 1.5, "geo": {"wgs": {"y": "47"}}, "stock": {"bikes": "3.0"}}]'
    )
    station = feeds.normalise_stations(
        parse_body(spark, body, layout.fields), [feeds.Network("paris", "NEW", layout)]
    )
    assert station.select(
        "station_id", "longitude", "latitude", "bicycle_available"
    ).first() == ("NEW-4", 1.5, 47, 3)


@pytest.mark.parametrize(
    ("nested", "stray"),
    [("{}", "{}"), ("{}", '"{\\"a\\": 1}"'), ('{"k": 1, "k": 2}', "{}")],
)
def test_schema_drift_uses_last_value_of_duplicate_key(spark, nested, stray):
    body = f'[{{"a": 1, "b c": null, "a": "1"}}, {{"a": {nested}, "a": "x"}}, {stray}]'
    drift = schema_drift(responses(spark, [body]))
    assert_same_rows(
        drift.select("field_name", "json_type", "n_records"),
        [("a", "string", 2), ("b c", "null", 1)],
    )


@pytest.mark.parametrize("stray", [{}, 7])
def test_schema_drift_reports_json_types_regardless_of_string_content(spark, stray):
    record = {"1": "0", '2": 3': " 0", "n": -1.5e300, "o": '{"k": 1}'}
    record |= {"p": {"k": [1]}, "q": ["x"], "t": "true", "u": True}
    types = [
        "string",
        "string",
        "number",
        "string",
        "object",
        "array",
        "string",
        "boolean",
    ]
    drift = schema_drift(
        responses(spark, [json.dumps([record, stray, record], indent=1)])
    )
    assert_same_rows(
        drift.select("field_name", "json_type", "n_records"),
        [(*pair, 2) for pair in zip(record, types)],
    )


def test_parses_counts_from_text(spark):
    expected = {
        "12": 12,
        "12.5": 13,
        "-12.5": -13,
        "999999999.5": 10**9,
        "+1": None,
        "1.": None,
        "١": None,
        "": None,
    }
    assert evaluate(spark, count_from_text, expected) == expected


def test_only_null_and_all_zero_city_codes_are_invalid(spark):
    expected = {
        "0": False,
        "00000": False,
        None: False,
        "01001": True,
        "2A004": True,
        "": True,
        "0\n": True,
    }
    assert evaluate(spark, is_valid_city_code, expected) == expected


def test_parses_local_date_and_utc_timestamp(spark):
    expected = {
        "2024-12-02T00:30:00+01:00": (DAY, dt.datetime(2024, 12, 1, 23, 30)),
        "2024-12-02T23:00:00-01:30": (DAY, dt.datetime(2024, 12, 3, 0, 30)),
        "2025-03-30T02:30:00Z": (dt.date(2025, 3, 30), dt.datetime(2025, 3, 30, 2, 30)),
        "2024-12-02T24:00:00Z": (DAY, None),
        "2024-12-02 10:00:00Z": (DAY, None),
        "2024-02-30T10:00:00Z": (None, None),
        "2024-1-2T10:00:00Z": (None, None),
    }
    assert (
        evaluate(
            spark,
            lambda text: struct(parse_local_date(text), parse_utc_timestamp(text)),
            expected,
        )
        == expected
    )
