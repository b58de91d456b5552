"""Forward curves: pivot settlement rows to wide curve tables and unpivot them to long format."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lag,
    lit,
    min_by,
    row_number,
    when,
)

from wattledger.config import GAS, MARKETS, POWER, Market
from wattledger.functions.calendar import next_month_start
from wattledger.functions.parsing import composite_key, parse_date
from wattledger.operators.effort import estimate_partitions
from wattledger.operators.intervals import FILE_ORDER
from wattledger.operators.keys import has_null_key
from wattledger.operators.latest import get_latest_rows, filter_latest_date
from wattledger.operators.quotes import SETTLEMENT_FILE, is_file_of, with_trade_date

DESK_DATE = ("desk_id", "trade_date")
CURVE_KEY = (*DESK_DATE, "strip")
CONTRACT = ("desk_id", "leg", "strip")


def pivot_curves_per_file(
    settlements: DataFrame, legs: DataFrame, market: Market
) -> DataFrame:
    """Pivot a market's settlement rows to one row per file, trade date and strip.

    A single aggregation replaces a chain of full outer joins, one per leg. Aggregating prices
    would hide duplicate contracts, so validation errors are counted in the same pass and reported
    in ``reason``, which is null for valid rows. ``is_rejected`` flags all rows of an invalid file.

    The input is scanned once and pivoted on the raw date strings. Dates are parsed and filled on
    the much smaller wide table, then different formats of the same date are merged within a file.
    """
    join_keys, leg = ["hub", "product"], col("leg")
    market_legs = legs.filter(col("market") == market.name).select(*join_keys, "leg")
    market_rows = settlements.filter(is_file_of(market)).join(
        market_legs, join_keys, "left"
    )
    value_aggs = {name: F.max(when(leg == name, col("price"))) for name in market.legs}
    count_aggs = {f"{name}_rows": count_if(leg == name) for name in market.legs}
    date_error = when(isnull("trade_date"), "unreadable trade date").when(
        isnull("strip"), "unreadable strip"
    )
    reason = when(array_max(array(*map(F.sum, count_aggs))) > 1, "repeated contract")
    for name in market.expiration_columns:
        text = when(leg == market.expiring_leg, col("expiration_text"))
        market_rows = market_rows.withColumn(name, parse_date(text))
        value_aggs[name], count_aggs[f"{name}_faults"] = F.max(name), count(
            text
        ) - count(name)
        reason = reason.when(F.sum(f"{name}_faults") > 0, "unreadable expiration date")
    # Keep rows that match no leg as one group, since blank trade dates may be filled from them.
    market_rows = market_rows.withColumns(
        {
            "is_kept": leg.isNotNull(),
            "strip_text": when(leg.isNotNull(), col("strip_text")),
        }
    )
    by_raw_date = market_rows.groupBy(
        *SETTLEMENT_FILE, "trade_date_text", "strip_text", "is_kept"
    ).agg(
        F.min("row_index").alias("first_row"),
        *(agg_expr.alias(name) for name, agg_expr in (value_aggs | count_aggs).items()),
    )
    # Spark uses a sort aggregate for strings: no hash table, and the window reuses the sort order.
    reason = coalesce(F.max(date_error), reason)
    file_has_error = count("reason").over(Window.partitionBy(*SETTLEMENT_FILE)) > 0
    return (
        with_trade_date(by_raw_date)
        .filter("is_kept")
        .withColumn("strip", parse_date(col("strip_text")))
        .groupBy(*SETTLEMENT_FILE, "trade_date", "strip")
        .agg(*(F.max(name).alias(name) for name in value_aggs), reason.alias("reason"))
        .withColumn("is_rejected", file_has_error & ~has_null_key(SETTLEMENT_FILE))
    )


def find_rejected_files(file_curves: DataFrame) -> DataFrame:
    """Return the invalid files from ``pivot_curves_per_file``, listing errors in ``reason``."""
    reasons = array_join(array_sort(collect_set("reason")), "; ")
    invalid_df = file_curves.filter("reason IS NOT NULL")
    return invalid_df.groupBy(*SETTLEMENT_FILE).agg(reasons.alias("reason"))


def get_accepted_curves(file_curves: DataFrame) -> DataFrame:
    """Return the full row from the latest valid file for each desk, trade date and strip."""
    valid_df = file_curves.filter("NOT is_rejected").drop("reason", "is_rejected")
    latest_df = get_latest_rows(valid_df, CURVE_KEY, FILE_ORDER)
    return latest_df.withColumn("primary_key", composite_key("trade_date", "strip"))


def union_markets(gas: DataFrame, power: DataFrame) -> DataFrame:
    """Union the gas and power curves with a ``market`` column, without aligning their dates."""
    return gas.withColumn("market", lit(GAS.name)).unionByName(
        power.withColumn("market", lit(POWER.name)), allowMissingColumns=True
    )


def estimate_unpivot_partitions(curves: DataFrame) -> int:
    """Estimate the partition count needed to unpivot the output of ``union_markets``."""
    return estimate_partitions(
        curves, sum(len(market.legs) for market in MARKETS) // len(MARKETS)
    )


def repartition_for_unpivot(curves: DataFrame, *keys: str) -> DataFrame:
    """Repartition wide rows by ``keys``, sizing the partitions for the unpivoted row count."""
    return curves.repartition(estimate_unpivot_partitions(curves), *keys)


def unpivot_legs(curves: DataFrame, legs: Collection[str] | None = None) -> DataFrame:
    """Unpivot the price columns of ``union_markets`` to ``leg`` and ``price`` rows, keeping nulls.

    Unlike ``DataFrame.unpivot``, this preserves the input partitioning, so callers can shuffle the
    compact wide rows and then group or window the much larger long table without another shuffle.
    """
    cases = []
    for market in MARKETS:
        selected_legs = [leg for leg in market.legs if legs is None or leg in legs]
        structs = ", ".join(
            f"struct('{leg}' AS leg, `{leg}` AS price)" for leg in selected_legs
        )
        cases.append(f"WHEN '{market.name}' THEN array({structs})")
    null_array = "CAST(NULL AS array<struct<leg: string, price: decimal(18,6)>>)"
    long_df = curves.selectExpr(
        "*", f"inline(CASE market {' '.join(cases)} ELSE {null_array} END)"
    )
    return long_df.drop(*(leg for market in MARKETS for leg in market.legs))


def get_leg_prices(curves: DataFrame, legs: Collection[str] | None = None) -> DataFrame:
    """Return one row per non-null price in the output of ``union_markets``."""
    return unpivot_legs(curves, legs).filter("price IS NOT NULL")


def with_previous_price(prices: DataFrame) -> DataFrame:
    """Add each contract's ``previous_date`` and ``previous_price``, with no lookback limit."""
    contract_window = Window.partitionBy(*CONTRACT).orderBy("trade_date")
    return prices.withColumns(
        {
            "previous_date": lag("trade_date").over(contract_window),
            "previous_price": lag("price").over(contract_window),
        }
    )


def is_forward() -> Column:
    """Check whether delivery starts after the month of the trade date."""
    return col("strip") >= next_month_start("trade_date")


def assign_forward_slots(curves: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the forward rows of ``union_markets``, numbered by strip as ``slot`` per trade date.

    If the input is already partitioned by coarser columns, pass them in to avoid a shuffle.
    """
    window = Window.partitionBy(*DESK_DATE, "market", *partition_cols).orderBy("strip")
    return curves.filter(is_forward()).withColumn(
        "slot", row_number().over(window).cast("long")
    )


def get_latest_forward_curves(curves: DataFrame) -> DataFrame:
    """Return each leg's forward curve on the latest trade date for its desk and market."""
    latest_curves = filter_latest_date(curves, ["desk_id", "market"], "trade_date")
    return unpivot_legs(assign_forward_slots(latest_curves)).select(
        "desk_id", "leg", "slot", "trade_date", "strip", "price"
    )


def get_front_contracts(gas: DataFrame) -> DataFrame:
    """Return the earliest priced, unexpired Henry Hub contract for each desk and trade date."""
    active_contracts = gas.filter(
        "henry_hub IS NOT NULL AND henry_hub_expiration >= trade_date"
    )
    return active_contracts.groupBy(*DESK_DATE).agg(
        F.min("strip").alias("strip"), min_by("henry_hub", "strip").alias("henry_hub")
    )
