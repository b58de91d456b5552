"""Tests for the price feed client. The URL, credentials and API responses are fake."""

import dataclasses
import datetime as dt
import io
import json
import urllib.error
import urllib.parse

import pytest

from tests.support.compare import values
from tests.support.rows import day, plant, table
from wattledger.sources import price_feed
from wattledger.sources.price_feed import PriceFeedConfig, PriceServiceError

FEED = PriceFeedConfig(
    "https://prices.invalid/lmp", "key", "*", day("2023-01-30"), day("2023-02-05")
)


@pytest.fixture
def locations(spark):
    plants = [plant(1), plant(2), plant(3, node_code="ñ &=")]
    return price_feed.get_fleet_locations(table(spark, "plants", plants))


@pytest.mark.parametrize("days, at_once", [(1, 1), (3, 2), (31, 20)])
def test_fetched_prices_are_independent_of_request_batching(
    space, locations, days, at_once
):
    def fake_http_get(url, headers):
        if headers["Authorization"] != "Basic a2V5Oio=":
            raise PriceServiceError("unauthorized")
        params = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        start, end = (
            dt.date.fromisoformat(params[name]) for name in ("start_date", "end_date")
        )
        dates = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
        records = [
            {
                "location": code,
                "date": str(d),
                "timestamp": f"{d}T12:00:00.000Z",
                "rt_lmp": d.day,
            }
            for code in params["location_id"].split(",")
            for d in dates
        ]
        return json.dumps({"lmp": records})

    config = dataclasses.replace(
        FEED, days_per_request=days, locations_per_request=at_once, connections=2
    )
    prices_df = price_feed.fetch_prices(space, locations, config, fake_http_get)
    assert values(prices_df, "location_code", "rt_lmp") == [
        (code, price)
        for code in ("HUB", "NODE", "ñ &=")
        for price in (1, 2, 3, 4, 5, 30, 31)
    ]


@pytest.mark.parametrize("body", ['{"error": "rate limit"}', '{"lmp": [', None])
def test_malformed_response_raises(space, locations, body):
    with pytest.raises(Exception, match="malformed answer for"):
        price_feed.fetch_prices(space, locations, FEED, lambda url, headers: body)


def test_failed_request_raises_but_empty_result_does_not(space, locations):
    def failing_http_get(url, headers):
        raise PriceServiceError("no route")

    with pytest.raises(Exception, match="no route"):
        price_feed.fetch_prices(space, locations, FEED, failing_http_get)
    assert price_feed.fetch_prices(
        space, locations, FEED, lambda *_: '{"lmp": []}'
    ).isEmpty()


@pytest.mark.parametrize(
    "statuses, waits, succeeds",
    [
        ([503, 429, 200], [2, 4], True),
        ([401], [], False),
        ([500] * 4, [2, 4, 8], False),
    ],
)
def test_retries_only_transient_errors_with_backoff(
    monkeypatch, statuses, waits, succeeds
):
    sleep_calls, status_iter = [], iter(statuses)

    def fake_urlopen(request, timeout):
        if (status := next(status_iter)) != 200:
            raise urllib.error.HTTPError(request.full_url, status, "refused", {}, None)
        return io.BytesIO(b"body")

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setattr(price_feed, "sleep", sleep_calls.append)
    if succeeds:
        assert price_feed.http_get(FEED.url, {}) == "body"
    else:
        with pytest.raises(PriceServiceError, match=str(statuses[-1])):
            price_feed.http_get(FEED.url, {})
    assert sleep_calls == waits


def test_config_loads_from_spark_conf_and_hides_password_in_repr(spark, setting):
    defaults = {"user": "someone", "start_date": "2023-01-01", "end_date": "2023-01-02"}
    with pytest.raises(ValueError, match="spark.wattledger.prices.url"):
        PriceFeedConfig.from_conf(spark, **defaults)
    for name, value in {
        "url": FEED.url,
        "password": "hush",
        "connections": "3",
    }.items():
        setting(f"spark.wattledger.prices.{name}", value)
    config = PriceFeedConfig.from_conf(spark, **defaults)
    assert (config.password, config.connections, config.end_date) == (
        "hush",
        3,
        day("2023-01-02"),
    )
    assert "hush" not in repr(config)
    with pytest.raises(ValueError, match="ends before it starts"):
        dataclasses.replace(config, end_date=day("2022-12-31"))
