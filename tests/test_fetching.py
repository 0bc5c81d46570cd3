import hashlib
import io
from datetime import date
from functools import partial
from urllib.error import HTTPError, URLError

import numpy as np
import pytest

from kilocast.plans.fetching import fetch_planned_requests
from kilocast.plans.ingest import daily_feed_ingest
from kilocast.plans.refresh import daily_refresh
from kilocast.sources import requests
from kilocast.sources.stored import StoredTable
from kilocast.sources.tables import (
    DAILY_DEMAND,
    FEED_ENDPOINTS,
    FETCH_RANGES,
    INTRADAY_PAYLOADS,
    SAVED_NETWORKS,
)
from tests import brute_force as brute
from tests.made_up import make_daily_body, point, saved_networks
from tests.made_up import day as nth_day
from tests.support import assert_rows_equal, write_input_file


def test_fetch_stores_raw_bodies_and_continues_after_failures(spark, tmp_path):
    days = [date(2017, 2, day_of_month) for day_of_month in (14, 15, 16, 17)]
    # The second body is deliberately invalid UTF-8.
    bodies = {days[0]: b"", days[1]: "ñ\r\n".encode() + b"\xff\x00"}
    for day, body in bodies.items():
        (tmp_path / f"plan&zone=7&day={day}").write_bytes(body)
    write_input_file(
        tmp_path,
        FEED_ENDPOINTS,
        [
            ("plan", "intraday", f"{tmp_path.as_uri()}/plan"),
            ("daily", "daily", "no url"),
        ],
    )
    ranges = [
        (1, 7, "intraday", days[0], days[3]),
        (2, 7, "intraday", days[0], days[1]),
        (3, 7, "daily", *days[:2]),
    ]
    source = write_input_file(tmp_path, FETCH_RANGES, ranges)

    expected = [
        (7, "plan", day, day, True, len(body), hashlib.md5(body).hexdigest())
        for day, body in bodies.items()
    ]
    expected += [
        (7, "plan", days[2], days[2], False, None, None),
        (7, "daily", *days[:2], False, None, None),
    ]
    assert_rows_equal(fetch_planned_requests(spark, source, output=source), expected)
    for row in (
        StoredTable.open(spark, f"{source}/landed")
        .read()
        .filter("feed = 'plan'")
        .collect()
    ):
        assert row.url.endswith(f"day={row.first_day}") and row.body == bodies.get(
            row.first_day
        )
        assert row.first_day in bodies or "No such file" in row.error


def test_fetched_responses_can_be_ingested(spark, tmp_path):
    day = date(2020, 3, 1)
    response_path = (
        tmp_path
        / f"daily&zone=7&start_date={day}T00:00&end_date={day}T22:00&time_trunc=day"
    )
    response_path.write_text(make_daily_body([point(5.5, day)]), encoding="utf-8")
    write_input_file(
        tmp_path, FEED_ENDPOINTS, [("daily", "daily", f"{tmp_path.as_uri()}/daily")]
    )
    source = write_input_file(
        tmp_path, FETCH_RANGES, [(1, 7, "daily", day, day), (2, 8, "daily", day, day)]
    )
    fetch_planned_requests(spark, source, output=source)
    assert_rows_equal(
        daily_feed_ingest(spark, source).select("zone_id", "times", "demand"),
        [(7, day, 5.5)],
    )


def test_rerun_fetches_only_missing_responses(spark, tmp_path):
    day = date(2017, 2, 14)
    write_input_file(
        tmp_path, FEED_ENDPOINTS, [("plan", "intraday", f"{tmp_path.as_uri()}/plan")]
    )
    source = write_input_file(
        tmp_path,
        FETCH_RANGES,
        [(zone, zone, "intraday", day, date(2017, 2, 15)) for zone in (1, 2)],
    )
    for body, zones in (("first", [1]), ("second", [1, 2]), ("third", [1, 2])):
        for zone in zones:
            (tmp_path / f"plan&zone={zone}&day={day}").write_text(body)
        fetch_planned_requests(spark, source, output=source)
    payloads_df = INTRADAY_PAYLOADS.read(spark, source).select("zone_id", "body")
    assert_rows_equal(payloads_df, [(1, "first"), (2, None), (2, "second")])


def test_daily_refresh_fetches_missing_data_and_resumes_on_rerun(spark, tmp_path):
    def write_response(zone: int, start: int, end: int, points: list) -> None:
        filename = f"daily&zone={zone}&start_date={nth_day(start)}T00:00&end_date={nth_day(end)}T22:00&time_trunc=day"
        (tmp_path / filename).write_text(
            make_daily_body([point(kwh, nth_day(n)) for n, kwh in points]),
            encoding="utf-8",
        )

    write_input_file(tmp_path, SAVED_NETWORKS, saved_networks())
    write_input_file(
        tmp_path,
        DAILY_DEMAND,
        [*((1, nth_day(n), 5e5) for n in range(29)), (3, nth_day(0), 1.0)],
    )
    spans = [
        (1, 0, 28),
        (1, 28, 29),
        (1, 28, 29),
        (1, 29, 31),
        (2, 0, 0),
        (2, 1, 1),
        (3, 5, 4),
    ]
    ranges = [
        (n, zone, "daily", nth_day(start), nth_day(end))
        for n, (zone, start, end) in enumerate(spans)
    ]
    source = write_input_file(tmp_path, FETCH_RANGES, ranges)
    write_response(1, 0, 28, [(0, 1.0)])
    write_response(1, 28, 29, [(28, 4e5), (29, 7e5)])
    write_response(1, 29, 31, [(29, 6e5)])
    write_response(2, 0, 0, [])
    refresh = partial(
        daily_refresh,
        spark,
        source,
        base_url=f"{tmp_path.as_uri()}/daily",
        output=source,
    )

    [prediction] = brute.network_output(
        brute.load_saved_network(source, "dense")["layers"],
        np.array([[0.5] * 28 + [0.4, 0.7]]),
    )
    other_zone_rows = [(2, 2, 2, 0, None, None), (3, 0, 0, 0, nth_day(0), None)]
    assert_rows_equal(
        refresh(), [(1, 2, 0, 1, nth_day(29), 1e6 * prediction), *other_zone_rows]
    )
    failures_df = (
        StoredTable.open(spark, f"{source}/failed_requests")
        .read()
        .selectExpr("first_day", "left(reason, 9)")
    )
    assert_rows_equal(
        failures_df, [(nth_day(0), "no_points"), (nth_day(1), "URLError:")]
    )
    write_response(1, 29, 31, [(30, 9e9)])
    assert_rows_equal(
        refresh(), [(1, 1, 0, 0, nth_day(29), 1e6 * prediction), *other_zone_rows]
    )


@pytest.mark.parametrize(
    ("failures", "body", "calls"),
    [
        (
            [URLError(TimeoutError()), HTTPError("url", 503, "busy", {}, None)],
            b"answer",
            3,
        ),
        ([ConnectionResetError()] * 3, None, 3),
        ([HTTPError("url", 404, "missing", {}, None)], None, 1),
    ],
)
def test_retries_only_transient_failures(monkeypatch, failures, body, calls):
    attempts = []

    def fake_urlopen(url, timeout):
        attempts.append((url, timeout))
        if len(attempts) <= len(failures):
            raise failures[len(attempts) - 1]
        return io.BytesIO(b"answer")

    monkeypatch.setattr(requests, "urlopen", fake_urlopen)
    fetched_body, error = requests.fetch_url(
        "url", requests.FetchPolicy(timeout=2, backoff=0)
    )
    assert (fetched_body, error is None, attempts) == (
        body,
        body is not None,
        [("url", 2)] * calls,
    )
