"""Volatility and correlation reports for forward prices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, ln, sqrt, stddev_samp

from wattledger.config import POWER
from wattledger.functions.calendar import calendar_months_between
from wattledger.functions.measures import fit_line, safe_divide
from wattledger.operators.curves import (
    CONTRACT,
    CURVE_KEY,
    repartition_for_unpivot,
    get_leg_prices,
    estimate_unpivot_partitions,
    with_previous_price,
)
from wattledger.operators.effort import hint_shuffle_join
from wattledger.operators.smoothing import with_exponential_average

TRADING_DAYS_PER_YEAR = 252


def volatility_term_structure(curves: DataFrame, legs: DataFrame) -> DataFrame:
    """Compute each curve's annualized volatility by months to delivery.

    Basis legs are excluded because their prices cross zero, where log returns are undefined.
    """
    basis_legs = legs.filter("leg_kind = 'basis'").select("leg")
    partitioned_curves = repartition_for_unpivot(curves, "desk_id", "strip")
    prices = get_leg_prices(partitioned_curves).join(basis_legs, "leg", "left_anti")
    return (
        _compute_log_returns(prices)
        .groupBy(
            "desk_id",
            "leg",
            calendar_months_between("trade_date", "strip").alias("months_ahead"),
        )
        .agg(
            count("*").alias("return_count"),
            (stddev_samp("log_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
        )
        .filter("return_count >= 2")
    )


def compute_ewma_volatility(gas: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute annualized, exponentially weighted volatility per Henry Hub contract and date."""
    prices = gas.selectExpr(*CURVE_KEY, "'henry_hub' AS leg", "henry_hub AS price")
    returns = _compute_log_returns(prices).withColumn("squared", F.pow("log_return", 2))
    smoothed = with_exponential_average(
        returns, CONTRACT, "trade_date", "squared", decay, name="variance"
    )
    volatility = sqrt(col("variance") * TRADING_DAYS_PER_YEAR)
    return smoothed.select(
        "desk_id", "strip", "trade_date", "log_return", volatility.alias("volatility")
    )


def gas_power_correlation(curves: DataFrame) -> DataFrame:
    """Correlate each power curve's daily changes with Henry Hub's for the same delivery month."""
    contract_window = Window.partitionBy(*CONTRACT).orderBy("trade_date")
    gas = curves.filter("henry_hub IS NOT NULL").selectExpr(
        *CURVE_KEY, "henry_hub AS gas_price"
    )
    power_with_gas = curves.filter(col("market") == POWER.name).join(
        hint_shuffle_join(gas), list(CURVE_KEY)
    )
    regression = fit_line("gas_move", "power_move")
    return (
        get_leg_prices(
            power_with_gas.repartition(
                estimate_unpivot_partitions(curves), "desk_id", "strip"
            )
        )
        .withColumn(
            "gas_move", col("gas_price") - lag("gas_price").over(contract_window)
        )
        .withColumn("power_move", col("price") - lag("price").over(contract_window))
        .filter("power_move IS NOT NULL")
        .groupBy("desk_id", "leg")
        .agg(
            count("*").alias("pairs"),
            regression.correlation.alias("correlation"),
            regression.slope.alias("slope"),
        )
    )


def _compute_log_returns(prices: DataFrame) -> DataFrame:
    lagged_prices = with_previous_price(prices.filter("price > 0")).filter(
        "previous_price IS NOT NULL"
    )
    return lagged_prices.withColumn(
        "log_return", ln(safe_divide("price", "previous_price"))
    )
