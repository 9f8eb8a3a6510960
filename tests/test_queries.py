"""Query tests on edge-case, sample and empty tables. Queries with exact results must match their reference SQL."""

import re

import pytest

from spokehouse.catalog import QUERIES
from spokehouse.operators.skew import HOT_KEY_ROWS
from tests.helpers import assert_matches_sql, settings

# For each query with a dedicated hot-key plan, a row threshold that some keys in the edge-case tables exceed.
HOT_KEY_LIMITS = {
    "check_primary_key": 5,
    "city_bikes_as_of": 200,
    "empty_full_episodes": 200,
    "export_city_maps": 2,
    "feed_outages": 10,
    "late_readings": 200,
    "poll_coverage": 60,
    "rebalancing_needs": 1,
    "same_day_rerun": 200,
    "stream_empty_alerts": 50,
    "truck_visits": 200,
}


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(("name", "limit"), HOT_KEY_LIMITS.items())
def test_hot_key_plan_matches_reference_sql(spark, odd_dir, name, limit):
    with settings(spark, {HOT_KEY_ROWS: str(limit)}):
        assert_matches_sql(QUERIES[name](spark, odd_dir), QUERIES[name], odd_dir)
