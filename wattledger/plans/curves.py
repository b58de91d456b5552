"""Queries on the stored gas and power curves."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wattledger.config import MARKETS
from wattledger.jobs import database_sync
from wattledger.learning.factors import compute_risk_factors
from wattledger.operators import curves as operators
from wattledger.plans.inputs import Inputs
from wattledger.quality import curves as checks
from wattledger.reports import curves as reports
from wattledger.reports import risk, valuation
from wattledger.sinks.csv_export import export_desk_curves, read_desk_curves
from wattledger.sources.database import Database
from wattledger.storage import Workspace


def power_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each desk's power curves to CSV in date order and return the exported rows."""
    power_curves = Inputs(spark, data_dir)["power_store"]
    path = export_desk_curves(
        Workspace.fresh(spark, "export"), "desk_power_curves", power_curves
    )
    return read_desk_curves(spark, path, power_curves.schema)


def database_curve_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both curve tables to the database, read them back and return control totals."""
    inputs = Inputs(spark, data_dir)
    database = Database.from_conf(Workspace.fresh(spark, "database"))
    for market in MARKETS:
        database_sync.store_curves(database, market, inputs[market.table])
    return database_sync.control_totals(database_sync.read_curves(database))


def latest_forward_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all curves for each desk's latest trade date, in long format."""
    return operators.get_latest_forward_curves(Inputs(spark, data_dir).curves)


def missing_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trade dates for which a desk's gas or power file was never loaded."""
    return checks.missing_trade_dates(Inputs(spark, data_dir).curves)


def curve_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored curve's delivery range and number of missing delivery months."""
    return checks.compute_coverage(Inputs(spark, data_dir).curves)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose price was unchanged for five or more consecutive settlements."""
    return checks.find_stale_runs(Inputs(spark, data_dir).curves)


def desk_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that are outliers relative to the median across desks."""
    return checks.find_desk_outliers(
        Workspace.fresh(spark, "outliers"), Inputs(spark, data_dir).curves
    )


def curve_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate prices for the delivery months missing within a curve."""
    return reports.interpolate_gaps(Inputs(spark, data_dir).curves)


def gas_delivered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered gas prices (Henry Hub plus basis) and flag the cheapest supply point."""
    return reports.compute_delivered_gas_prices(Inputs(spark, data_dir)["gas_store"])


def spark_spreads(
    spark: SparkSession, data_dir: str, heat_rate: Decimal = reports.HEAT_RATE
) -> DataFrame:
    """Compute the spark spread (a gas plant's forward margin) and the market-implied heat rate."""
    inputs = Inputs(spark, data_dir)
    return reports.spark_spreads(inputs["gas_store"], inputs["power_store"], heat_rate)


def calendar_strip_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-year average prices for every curve and trade date."""
    return reports.compute_calendar_strips(Inputs(spark, data_dir).curves)


def around_the_clock_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each power hub's around-the-clock price per delivery month."""
    return reports.compute_around_the_clock_prices(
        Inputs(spark, data_dir)["power_store"]
    )


def curve_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's price change since its previous settlement."""
    return reports.compute_daily_changes(Inputs(spark, data_dir).curves)


def front_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous front-month Henry Hub series, back-adjusted for roll gaps."""
    return reports.front_month_series(Inputs(spark, data_dir)["gas_store"])


def volatility_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each curve's volatility by months to delivery."""
    inputs = Inputs(spark, data_dir)
    return risk.volatility_term_structure(inputs.curves, inputs.legs)


def ewma_gas_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted volatility of each Henry Hub contract."""
    return risk.compute_ewma_volatility(Inputs(spark, data_dir)["gas_store"])


def gas_power_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of price changes between each power curve and Henry Hub."""
    return risk.gas_power_correlation(Inputs(spark, data_dir).curves)


def curve_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three factors that explain most daily variation in each outright model curve."""
    return compute_risk_factors(Inputs(spark, data_dir).curves)


def forward_vs_realized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery month's last Houston forward price with realized real-time prices."""
    inputs = Inputs(spark, data_dir)
    return valuation.forward_vs_realized(inputs["power_store"], inputs.prices)


def hourly_forward_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape each desk's latest Houston curve into an hourly forward curve."""
    inputs = Inputs(spark, data_dir)
    return valuation.hourly_forward_curve(inputs["power_store"], inputs.prices)
