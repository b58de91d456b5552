"""Queries on hourly prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.functions.calendar import to_local_time
from wattledger.functions.parsing import format_local_time
from wattledger.jobs.daily_report import answered_records
from wattledger.learning.forecasts import forecast_prices
from wattledger.learning.spikes import clip_spikes
from wattledger.operators import prices as operators
from wattledger.plans.inputs import Inputs
from wattledger.quality.prices import check_hour_coverage
from wattledger.reports import prices as reports
from wattledger.storage import Workspace
from wattledger.streaming import prices as streams


def price_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten price responses into typed hourly records, quarantining invalid responses."""
    workspace = Workspace.fresh(spark, "price_answers")
    return answered_records(
        workspace, workspace, Inputs(spark, data_dir)["price_responses"]
    ).select(
        "response_id",
        col("record_index").cast("long"),
        "location_code",
        "price_date",
        "ts_utc",
        format_local_time(to_local_time("ts_utc")).alias("local_time"),
        "rt_lmp",
    )


def hourly_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's hourly hub price, node price and basis, in UTC and local time."""
    data = Inputs(spark, data_dir)
    return operators.compute_hourly_basis(data.prices, data["plants"])


def prices_with_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly prices with each location's daily minimum and maximum."""
    return operators.with_daily_range(Inputs(spark, data_dir).prices)


def price_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check hourly price completeness per location and day, accounting for DST transitions."""
    return check_hour_coverage(Inputs(spark, data_dir).prices)


def negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive negative prices at each location."""
    return reports.find_negative_price_periods(Inputs(spark, data_dir).prices)


def monthly_peak_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's monthly peak, off-peak and all-hours mean price."""
    return reports.compute_monthly_block_prices(Inputs(spark, data_dir).prices)


def basis_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each plant's basis by month and hour of day to show when congestion is costly."""
    data = Inputs(spark, data_dir)
    return reports.compute_basis_by_hour(data.prices, data["plants"])


def node_hub_hedge_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's node-to-hub hedge ratio and hedge effectiveness."""
    data = Inputs(spark, data_dir)
    return reports.compute_hedge_ratios(data.prices, data["plants"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each location's prices."""
    return reports.estimate_price_quantiles(Inputs(spark, data_dir).prices)


def price_spike_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove outliers from each location's prices until none remain."""
    return clip_spikes(Inputs(spark, data_dir).prices)


def day_ahead_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price forecasts and actuals for each location's last day."""
    return forecast_prices(
        Workspace.fresh(spark, "price_forecast"), Inputs(spark, data_dir).prices
    )


def stream_hourly_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's hourly basis from the price record stream."""
    data = Inputs(spark, data_dir)
    workspace = Workspace.fresh(spark, "hourly_basis")
    return streams.track_hourly_basis(
        workspace, data.stream("price_records"), data["plants"]
    )


def stream_daily_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's daily min, max and mean price from the price response stream."""
    responses = Inputs(spark, data_dir).stream("price_responses")
    return streams.track_daily_ranges(Workspace.fresh(spark, "price_ranges"), responses)


def stream_price_spike_alerts(
    spark: SparkSession, data_dir: str, threshold: Decimal = streams.SPIKE_THRESHOLD
) -> DataFrame:
    """Return one alert per location and scarcity event in the price record stream."""
    records = Inputs(spark, data_dir).stream("price_records")
    return streams.track_spike_alerts(
        Workspace.fresh(spark, "price_alerts"), records, threshold
    )
