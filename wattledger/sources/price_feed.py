"""Fetch hourly prices from the price service, distributing requests across executors."""

from __future__ import annotations

import base64
import datetime as dt
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from time import sleep

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    date_add,
    datediff,
    explode,
    least,
    lit,
    raise_error,
    sequence,
    when,
    xxhash64,
)

from wattledger.operators.prices import PRICE_KEY, get_latest_prices
from wattledger.schemas import DATE, TIMESTAMP, TABLE_SCHEMAS, STRING, schema
from wattledger.sources.price_answers import flatten_responses, is_valid_response
from wattledger.storage import Workspace

CONF_PREFIX = "spark.wattledger.prices."

# Takes a URL and request headers. Returns the response body on success and raises otherwise.
Transport = Callable[[str, dict[str, str]], str]

_RESPONSES_SCHEMA = schema(
    fetched_at=TIMESTAMP,
    start_date=DATE,
    end_date=DATE,
    location_codes=STRING,
    response_body=STRING,
)


class PriceServiceError(RuntimeError):
    """Raised when the price service is unreachable or rejects a request."""


@dataclass(frozen=True)
class PriceFeedConfig:
    """Endpoint, credentials, inclusive date range, batch sizes and concurrency of the price feed."""

    url: str
    user: str = field(repr=False)
    password: str = field(repr=False)
    start_date: dt.date
    end_date: dt.date
    days_per_request: int = 31
    locations_per_request: int = 20
    connections: int = 8

    def __post_init__(self) -> None:
        if self.end_date < self.start_date:
            raise ValueError("the range of days to fetch ends before it starts")

    @classmethod
    def from_conf(cls, spark: SparkSession, **defaults: str) -> PriceFeedConfig:
        """Read each field from the setting ``spark.wattledger.prices.<field>``."""
        parsers = {"str": str, "int": int, "dt.date": dt.date.fromisoformat}
        values = {}
        for name, type_name in cls.__annotations__.items():
            raw_value = spark.conf.get(CONF_PREFIX + name, defaults.get(name))
            if raw_value is not None:
                values[name] = parsers[type_name](raw_value)
            elif not hasattr(cls, name):
                raise ValueError(f"the setting {CONF_PREFIX}{name} is missing")
        return cls(**values)

    def request_url(
        self, start: dt.date, end: dt.date, locations: Iterable[str]
    ) -> str:
        codes = ",".join(urllib.parse.quote(code, safe="") for code in locations)
        separator = "&" if "?" in self.url else "?"
        return f"{self.url}{separator}start_date={start}&end_date={end}&location_id={codes}"

    def request_headers(self) -> dict[str, str]:
        credentials = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        return {"Authorization": f"Basic {credentials}", "Accept": "application/json"}


def http_get(
    url: str, headers: dict[str, str], attempts: int = 4, timeout: float = 120
) -> str:
    """GET a URL, retrying network errors and HTTP 429 or 5xx responses with exponential backoff."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    attempt = 1
    while True:
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.read().decode("utf-8")
        except (OSError, http.client.HTTPException) as exc:
            is_client_error = isinstance(exc, urllib.error.HTTPError) and exc.code < 500
            if attempt == attempts or (
                is_client_error and exc.code != http.client.TOO_MANY_REQUESTS
            ):
                raise PriceServiceError(f"request for {url} failed: {exc}") from exc
        sleep(2**attempt)
        attempt += 1


def get_fleet_locations(plants: DataFrame) -> DataFrame:
    """Return the distinct node and hub codes across all plants."""
    codes = explode(array("node_code", "hub_code"))
    return plants.select(codes.alias("location_code")).distinct()


def fetch_responses(
    locations_df: DataFrame, config: PriceFeedConfig, transport: Transport = http_get
) -> DataFrame:
    """Fetch raw responses for the given ``location_code`` values as a ``price_responses`` table.

    Failed requests and malformed responses raise, so they are not mistaken for days without prices.
    At most ``config.connections`` tasks send requests concurrently. Every evaluation of the result
    repeats the requests, so materialize it before reuse.
    """

    def fetch_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for (start, end), codes in pdf.groupby(["start_date", "end_date"])[
                "location_code"
            ]:
                for i in range(0, len(codes), config.locations_per_request):
                    request_codes = codes.iloc[i : i + config.locations_per_request]
                    body = transport(
                        config.request_url(start, end, request_codes),
                        config.request_headers(),
                    )
                    response_row = (
                        pd.Timestamp.now("UTC"),
                        start,
                        end,
                        ",".join(request_codes),
                        body,
                    )
                    yield pd.DataFrame([response_row], columns=_RESPONSES_SCHEMA.names)

    first_day = lit(config.start_date)
    last_day = lit(config.end_date)
    offsets = sequence(
        lit(0), datediff(last_day, first_day), lit(config.days_per_request)
    )
    start = date_add(first_day, "offset")
    end = least(date_add(start, config.days_per_request - 1), last_day)
    malformed_error = raise_error(
        concat_ws(
            " ", lit("malformed answer for"), "location_codes", "start_date", "end_date"
        )
    )
    return (
        locations_df.withColumn("offset", explode(offsets))
        .select("location_code", start.alias("start_date"), end.alias("end_date"))
        .repartition(config.connections, "location_code", "start_date")
        .sortWithinPartitions("start_date", "location_code")
        .mapInPandas(fetch_partition, _RESPONSES_SCHEMA)
        .where(
            when(is_valid_response(col("response_body")), True).otherwise(
                malformed_error
            )
        )
        .withColumn(
            "response_id", xxhash64("fetched_at", "start_date", "location_codes")
        )
        .select(TABLE_SCHEMAS["price_responses"].names)
    )


def fetch_prices(
    workspace: Workspace,
    locations_df: DataFrame,
    config: PriceFeedConfig,
    transport: Transport = http_get,
) -> DataFrame:
    """Fetch and materialize the responses once, then return the latest price per location and hour."""
    responses_df = workspace.materialize(
        fetch_responses(locations_df, config, transport)
    )
    return get_latest_prices(flatten_responses(responses_df)).select(
        *PRICE_KEY, "price_date", "rt_lmp"
    )
