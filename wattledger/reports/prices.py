"""Hourly price reports. ``prices`` is always the output of ``get_latest_prices``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, median, when

from wattledger.functions.calendar import is_peak, month_start, to_local_time
from wattledger.functions.measures import fit_line, mean, safe_divide
from wattledger.operators.fleet import salted_join_plants
from wattledger.operators.prices import (
    NODE_AND_HUB,
    get_node_hub_pairs,
    join_node_hub_prices,
    filter_priced_hours,
)
from wattledger.operators.quantiles import approximate_percentiles
from wattledger.operators.runs import find_runs


def find_negative_price_periods(prices: DataFrame) -> DataFrame:
    """Find runs of consecutive hours with negative prices, when generators pay to produce."""
    negative_prices = filter_priced_hours(prices).filter("rt_lmp < 0")
    derived_columns = {"min_lmp": col("rt_lmp"), "month": month_start("local_time")}
    return find_runs(
        negative_prices.withColumns(derived_columns),
        ["location_code"],
        "ts_utc",
        max_gap=dt.timedelta(hours=1),
        measures={"min_lmp": F.min, "rt_lmp": F.sum},
        block="month",
    ).select(
        "location_code",
        col("run_start").alias("first_ts"),
        col("run_end").alias("last_ts"),
        col("run_length").alias("negative_hours"),
        "min_lmp",
        safe_divide("rt_lmp", "run_length").alias("mean_lmp"),
    )


def compute_monthly_block_prices(prices: DataFrame) -> DataFrame:
    """Average peak and off-peak prices per location and month, matching how futures trade."""
    peak_price = when(is_peak("local_time"), col("rt_lmp"))
    off_peak_price = when(~is_peak("local_time"), col("rt_lmp"))
    return (
        filter_priced_hours(prices)
        .groupBy("location_code", month_start("local_time").alias("price_month"))
        .agg(
            count(peak_price).alias("peak_hours"),
            count(off_peak_price).alias("off_peak_hours"),
            mean(peak_price).alias("peak_lmp"),
            mean(off_peak_price).alias("off_peak_lmp"),
            mean("rt_lmp").alias("all_hours_lmp"),
        )
    )


def compute_basis_by_hour(prices: DataFrame, plants: DataFrame) -> DataFrame:
    """Aggregate basis by plant, month and hour of day. Each group has about one value per day."""
    local_time = to_local_time("ts_utc")
    basis_profiles = (
        _get_complete_price_pairs(prices, plants)
        .groupBy(
            *NODE_AND_HUB,
            month_start(local_time).alias("price_month"),
            hour(local_time).alias("clock_hour"),
        )
        .agg(
            count("*").alias("observations"),
            mean("basis").alias("mean_basis"),
            median(col("basis").cast("double")).alias("median_basis"),
            F.min("basis").alias("worst_basis"),
        )
    )
    return salted_join_plants(
        basis_profiles, _select_plant_locations(plants), NODE_AND_HUB
    ).drop(*NODE_AND_HUB)


def compute_hedge_ratios(prices: DataFrame, plants: DataFrame) -> DataFrame:
    """Regress each plant's node price on its hub price to get the hedge ratio and R-squared."""
    regression = fit_line("hub_lmp", "node_lmp")
    hedge_ratios = (
        _get_complete_price_pairs(prices, plants)
        .groupBy(*NODE_AND_HUB)
        .agg(
            count("*").alias("observations"),
            regression.slope.alias("hedge_ratio"),
            regression.intercept.alias("intercept"),
            F.pow(regression.correlation, 2).alias("r_squared"),
        )
    )
    return (
        _select_plant_locations(plants)
        .join(hedge_ratios, list(NODE_AND_HUB))
        .drop(*NODE_AND_HUB)
    )


def estimate_price_quantiles(prices: DataFrame) -> DataFrame:
    """Compute approximate p05, p50, p95 and p99 prices over each location's full history."""
    percentiles = {"p05": 5, "p50": 50, "p95": 95, "p99": 99}
    estimates = approximate_percentiles(
        prices, ["location_code"], "rt_lmp", percentiles
    )
    return estimates.withColumnRenamed("value_count", "priced_hours")


def _get_complete_price_pairs(prices: DataFrame, plants: DataFrame) -> DataFrame:
    return join_node_hub_prices(prices, get_node_hub_pairs(plants)).filter(
        "basis IS NOT NULL"
    )


def _select_plant_locations(plants: DataFrame) -> DataFrame:
    return plants.select("plant_id", *NODE_AND_HUB)
