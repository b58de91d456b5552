"""Deduplicate hourly prices and join each plant's node prices to its hub prices.

A handful of hubs serve the whole fleet, so joining on the hub alone would be heavily skewed. Joins
start from the node and use location and time as the hub join key, which is evenly distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, hour, lit, to_date

from wattledger.functions.calendar import to_local_time
from wattledger.functions.measures import difference, mean
from wattledger.functions.parsing import parse_date, parse_instant
from wattledger.operators.effort import (
    repartition_for_fan_out,
    hint_shuffle_join,
    with_columns_evaluated_once,
)
from wattledger.operators.fleet import group_plant_ids
from wattledger.operators.latest import get_latest_rows

PRICE_KEY = ("location_code", "ts_utc")
LOCATION_DAY = ("location_code", "price_date")
NODE_AND_HUB = ("node_code", "hub_code")

# Deduplication order: per location and timestamp, keep the record that sorts last by these columns.
PRICE_ORDER = ("fetched_at", "rt_lmp", "price_date")


def parse_price_records(price_records: DataFrame) -> DataFrame:
    """Replace the date and timestamp strings with ``price_date`` and ``ts_utc``, null if invalid."""
    return with_columns_evaluated_once(
        price_records,
        price_date=parse_date(col("date_text")),
        ts_utc=parse_instant(col("instant_text")),
    ).drop("date_text", "instant_text")


def get_latest_prices(records: DataFrame) -> DataFrame:
    """Return the latest parsed record per location and timestamp. Its price may be null."""
    valid_records = records.select(*PRICE_KEY, *PRICE_ORDER).filter(
        "location_code IS NOT NULL AND ts_utc IS NOT NULL AND price_date IS NOT NULL"
    )
    return get_latest_rows(valid_records, PRICE_KEY, PRICE_ORDER)


def filter_priced_hours(prices: DataFrame) -> DataFrame:
    """Keep records with a non-null price and add ``local_time``."""
    return prices.filter("rt_lmp IS NOT NULL").withColumn(
        "local_time", to_local_time("ts_utc")
    )


def filter_location(prices: DataFrame, location: str) -> DataFrame:
    return prices.filter(col("location_code") == location)


def average_by_clock_hour(
    prices: DataFrame, prefix: str, *, whole_days: bool = False
) -> DataFrame:
    """Average prices per location and local clock hour, as ``<prefix>_code`` and ``<prefix>_lmp``.

    Meters record the repeated DST fall-back hour under one local time, so its two prices are
    averaged. ``whole_days`` partitions by location and day, so downstream operations within a
    location's day need no further shuffle.
    """
    day_keys = (f"{prefix}_code", "report_date")
    hourly_prices = filter_priced_hours(prices).select(
        col("location_code").alias(f"{prefix}_code"),
        to_date("local_time").alias("report_date"),
        hour("local_time").alias("clock_hour"),
        "rt_lmp",
    )
    if whole_days:
        # These rows use far more memory in the aggregation than their shuffle size suggests.
        hourly_prices = repartition_for_fan_out(hourly_prices, *day_keys)
    return hint_shuffle_join(
        hourly_prices.groupBy(*day_keys, "clock_hour").agg(
            mean("rt_lmp").alias(f"{prefix}_lmp")
        )
    )


def get_node_hub_pairs(plants: DataFrame) -> DataFrame:
    """Return distinct node-hub pairs, so a pair shared by several plants is computed once."""
    return plants.select(*NODE_AND_HUB).distinct()


def join_node_hub_prices(prices: DataFrame, sites: DataFrame) -> DataFrame:
    """Join ``sites`` to node and hub prices at every timestamp where both have a record.

    Prices are matched on UTC timestamp, never on position or local time. ``price_date`` comes from
    the hub record.
    """
    return (
        sites.join(_select_node_prices(prices), "node_code")
        .join(_select_hub_prices(prices), ["hub_code", "ts_utc"])
        .withColumn("basis", difference("node_lmp", "hub_lmp"))
    )


def compute_daily_node_prices(prices: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute the min and max node price and the mean basis per node, hub and market day."""
    return (
        join_node_hub_prices(prices, get_node_hub_pairs(plants))
        .groupBy(*NODE_AND_HUB, col("price_date").alias("report_date"))
        .agg(
            F.min("node_lmp").alias("lmp_min"),
            F.max("node_lmp").alias("lmp_max"),
            mean("basis").alias("basis"),
        )
    )


def compute_hourly_basis(prices: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute each plant's basis for every hub hour on the market days its node has records.

    Hours missing for the node are kept with a null basis so that gaps are visible.
    """
    node_days = prices.select(
        col("location_code").alias("node_code"), "price_date"
    ).distinct()
    return (
        group_plant_ids(plants, NODE_AND_HUB)
        .join(node_days, "node_code")
        .join(_select_hub_prices(prices), ["hub_code", "price_date"])
        .join(_select_node_prices(prices), ["node_code", "ts_utc"], "left")
        .select(
            explode("plant_ids").alias("plant_id"),
            "ts_utc",
            "price_date",
            to_local_time("ts_utc").alias("local_time"),
            "hub_lmp",
            "node_lmp",
            difference("node_lmp", "hub_lmp").alias("basis"),
        )
    )


def with_daily_range(prices: DataFrame) -> DataFrame:
    """Add the min and max price per location and market day, and flag the rows that match them."""
    day_window = Window.partitionBy(*LOCATION_DAY)
    price = col("rt_lmp")
    return prices.select(
        *PRICE_KEY,
        "price_date",
        price,
        F.min(price).over(day_window).alias("day_min"),
        F.max(price).over(day_window).alias("day_max"),
    ).withColumns(
        {
            "is_low": coalesce(price == col("day_min"), lit(False)),
            "is_high": coalesce(price == col("day_max"), lit(False)),
        }
    )


def _select_node_prices(prices: DataFrame) -> DataFrame:
    return hint_shuffle_join(
        prices.selectExpr("location_code AS node_code", "ts_utc", "rt_lmp AS node_lmp")
    )


def _select_hub_prices(prices: DataFrame) -> DataFrame:
    return hint_shuffle_join(
        prices.selectExpr(
            "location_code AS hub_code", "ts_utc", "price_date", "rt_lmp AS hub_lmp"
        )
    )
