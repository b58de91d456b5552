"""Data quality checks for stored curves. ``curves_df`` is the output of ``union_markets``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    inline,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
    year,
)

from wattledger.config import MARKETS
from wattledger.functions.calendar import calendar_months_between
from wattledger.operators.curves import (
    CONTRACT,
    DESK_DATE,
    repartition_for_unpivot,
    is_forward,
    get_leg_prices,
    unpivot_legs,
)
from wattledger.operators.model import with_expiry
from wattledger.operators.quantiles import exact_percentiles
from wattledger.operators.runs import find_runs
from wattledger.storage import Workspace


def missing_trade_dates(curves_df: DataFrame) -> DataFrame:
    """Find trading days within each desk's date range on which it has no rows for a market.

    A trading day is a trade date of any desk, so their number is bounded by the calendar. Only the
    gaps between a desk's dates are exploded and looked up, avoiding a cross join of desks and days.
    """
    desk_days_df = curves_df.groupBy(*DESK_DATE).agg(
        *(
            bool_or(col("market") == market.name).alias(market.name)
            for market in MARKETS
        )
    )
    trade_date = col("trade_date")
    date_window = Window.partitionBy("desk_id").orderBy(trade_date)
    market_structs = [
        struct(
            lit(market.name).alias("market"),
            F.max(when(col(market.name), trade_date))
            .over(date_window)
            .alias("last_loaded"),
        )
        for market in MARKETS
    ]
    range_end = coalesce(
        date_sub(lead("trade_date").over(date_window), 1), "trade_date"
    )
    return (
        desk_days_df.select(
            *DESK_DATE,
            range_end.alias("until"),
            array(*market_structs).alias("markets"),
        )
        .select(*DESK_DATE, "until", inline("markets"))
        .withColumn(
            "offset", explode(sequence(lit(0), datediff("until", "trade_date")))
        )
        .withColumn("trade_date", date_add("trade_date", "offset"))
        .filter("trade_date IS DISTINCT FROM last_loaded")
        .join(
            broadcast(curves_df.select("trade_date").distinct()),
            "trade_date",
            "left_semi",
        )
        .select("desk_id", "market", "trade_date", "last_loaded")
    )


def compute_coverage(curves_df: DataFrame) -> DataFrame:
    """Compute each curve's range of priced strips and count the unpriced months within it."""
    group_cols = ("desk_id", "leg", "trade_date")
    priced_strip = when(col("price").isNotNull(), col("strip"))
    month_bitmask = bit_or(expr("if(price IS NULL, 0, shiftleft(1, month(strip)))"))
    yearly_df = (
        unpivot_legs(repartition_for_unpivot(curves_df, *DESK_DATE))
        .groupBy(*group_cols, year("strip"))
        .agg(
            count("price").alias("strips"),
            F.min(priced_strip).alias("first"),
            F.max(priced_strip).alias("last"),
            bit_count(month_bitmask).alias("months"),
        )
    )
    month_span = calendar_months_between(F.min("first"), F.max("last")) + 1
    return yearly_df.groupBy(*group_cols).agg(
        F.sum("strips").alias("priced_strips"),
        F.min("first").alias("first_strip"),
        F.max("last").alias("last_strip"),
        coalesce(month_span - F.sum("months"), lit(0)).alias("holes"),
    )


def find_stale_runs(curves_df: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of unchanged settlement prices per contract, which indicate a stale feed."""
    prices_df = get_leg_prices(repartition_for_unpivot(curves_df, "desk_id", "strip"))
    return (
        find_runs(prices_df, CONTRACT, "trade_date", same=["price"])
        .filter(col("run_length") >= min_length)
        .selectExpr(
            *CONTRACT,
            "run_start AS first_date",
            "run_end AS last_date",
            "price",
            "run_length AS observations",
        )
    )


def find_desk_outliers(
    workspace: Workspace,
    curves_df: DataFrame,
    abs_tolerance: Decimal = Decimal("0.05"),
    rel_tolerance: Decimal = Decimal("0.25"),
) -> DataFrame:
    """Find prices that are outliers relative to their contract's median across all desks.

    The threshold is the sum of the absolute and relative tolerances. Only contracts whose minimum
    or maximum price is an outlier are joined back. They are materialized first so that Spark knows
    their actual size and can avoid shuffling the prices to join a few rows.
    """
    settlement_key = ["leg", "trade_date", "strip"]
    median = col("median")

    def is_outlier(price_col: str) -> Column:
        return (
            F.abs(col(price_col) - median)
            > F.abs(median) * rel_tolerance + abs_tolerance
        )

    percentiles = {"lowest": 0, "median": 50, "highest": 100}
    stats_df = exact_percentiles(
        get_leg_prices(curves_df), settlement_key, "price", percentiles
    )
    flagged_df = workspace.materialize(
        stats_df.filter(is_outlier("lowest") | is_outlier("highest"))
    )
    return (
        get_leg_prices(curves_df)
        .join(flagged_df, settlement_key)
        .filter(is_outlier("price"))
        .select(
            "desk_id",
            *settlement_key,
            "price",
            median.cast("double").alias("median_price"),
            col("value_count").alias("desks"),
        )
    )


def audit_rolls(gas_df: DataFrame) -> DataFrame:
    """Report which contract the model's roll drops after expiry.

    The roll is positional, so it drops a live contract if a file no longer lists the expired one.
    ``dropped_live`` flags those dates.
    """
    first_strips_df = (
        gas_df.filter(is_forward())
        .groupBy(*DESK_DATE)
        .agg(
            F.min("strip").alias("dropped_strip"),
            min_by("henry_hub", "strip").alias("dropped_price"),
            min_by("henry_hub_expiration", "strip").alias("dropped_expiration"),
        )
    )
    return (
        with_expiry(first_strips_df, gas_df)
        .filter("rolled")
        .select(
            *DESK_DATE, "expiry", "dropped_strip", "dropped_price", "dropped_expiration"
        )
        .withColumn(
            "dropped_live", calendar_months_between("trade_date", "dropped_strip") > 1
        )
    )
