"""Tests for feed downloads, using local files and mocked HTTP responses with synthetic content."""

import io
from urllib.error import HTTPError

import pytest

from spokehouse.sources.fetch import REQUEST_COLUMNS, make_downloader, fetch_responses
from tests.helpers import make_df


def test_each_request_yields_one_response_without_refetching(spark, tmp_path):
    feed_path = tmp_path / "served.json"
    missing_path = tmp_path / "absent.json"
    feed_path.write_text('[{"nom": "Rezé"}]', encoding="utf-8")
    requests = make_df(
        spark,
        REQUEST_COLUMNS,
        [("communes", 1, feed_path.as_uri()), ("communes", 2, missing_path.as_uri())],
    )

    first_batch = fetch_responses(requests, pause_s=0)
    feed_path.write_text("[]")
    second_batch = fetch_responses(requests, pause_s=0)

    responses = first_batch.union(second_batch).orderBy("response_id").collect()
    assert len({response.response_id for response in responses}) == 4
    assert [
        (response.zone_id, response.status, response.body) for response in responses
    ] == [
        (1, 200, '[{"nom": "Rezé"}]'),
        (2, None, None),
        (1, 200, "[]"),
        (2, None, None),
    ]
    assert responses[0].fetched_at < responses[2].fetched_at


def test_response_ids_follow_input_order_not_sort_order(spark, tmp_path):
    zones = [2**62, 7, 7, None, -1, *range(20, 0, -1)]
    requests = make_df(
        spark,
        REQUEST_COLUMNS,
        [("communes", zone, (tmp_path / "absent").as_uri()) for zone in zones],
    )
    responses = sorted(fetch_responses(requests, pause_s=0).collect())
    assert [
        (row.response_id - responses[0].response_id, row.zone_id) for row in responses
    ] == list(enumerate(zones))
    assert fetch_responses(requests.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("statuses", "expected", "pauses"),
    [
        ([404, 200], (404, "page 404"), []),
        ([None, 429, 200], (200, "page 200"), [1, 2]),
        ([500, 502, 503, 200], (503, "page 503"), [1, 2]),
        ([503, None, None, 200], (None, None), [1, 2]),
    ],
)
def test_retries_only_transient_errors(monkeypatch, statuses, expected, pauses):
    remaining_statuses = iter(statuses)
    sleep_calls = []

    def fake_urlopen(url, timeout):
        status = next(remaining_statuses)
        if status is None:
            raise TimeoutError(timeout)
        response = HTTPError(url, status, "", {}, io.BytesIO(f"page {status}".encode()))
        if status != 200:
            raise response
        return response

    monkeypatch.setattr("spokehouse.sources.fetch.urlopen", fake_urlopen)
    monkeypatch.setattr("spokehouse.sources.fetch.sleep", sleep_calls.append)
    assert (
        make_downloader(timeout_s=5, attempts=3, pause_s=1)("https://feed.invalid")
        == expected
    )
    assert sleep_calls == pauses
