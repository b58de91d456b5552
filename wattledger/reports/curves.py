"""Prices derived from the stored curves. ``curves_df`` is the output of ``union_markets``.

Per-leg reports repartition the wide rows once, on a key that includes the date or the strip, before
unpivoting. This shuffles far fewer bytes and reduces skew from large desks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    year,
)

from wattledger.config import BASIS_LEGS, POWER_HUBS
from wattledger.functions import calendar
from wattledger.functions.measures import (
    all_hours_price,
    difference,
    safe_divide,
    divide_if_positive,
    total,
    weighted_mean,
)
from wattledger.operators.curves import (
    CONTRACT,
    CURVE_KEY,
    DESK_DATE,
    repartition_for_unpivot,
    get_front_contracts,
    get_leg_prices,
    with_previous_price,
)
from wattledger.operators.effort import hint_shuffle_join
from wattledger.schemas import TOTAL_DECIMAL

# Heat rate of an efficient combined-cycle gas plant, in MMBtu per MWh.
HEAT_RATE = Decimal(7)
MODEL_POWER_LEGS = ("ad_hub_on_peak", "ad_hub_off_peak")
MODEL_SUPPLY_LEGS = ("eastern_gas_south", "tgp_z4_200l")


def compute_delivered_gas_prices(gas_df: DataFrame) -> DataFrame:
    """Add each regional basis to the Henry Hub price and flag the cheapest supply points."""
    basis = col("basis")
    return (
        gas_df.select("*", _explode_legs(BASIS_LEGS, "leg", "basis"))
        .filter(basis.isNotNull())
        .select(
            *CURVE_KEY,
            "leg",
            basis,
            (col("henry_hub") + basis).cast(TOTAL_DECIMAL).alias("delivered_price"),
            (basis == least(*BASIS_LEGS)).alias("is_cheapest"),
        )
    )


def spark_spreads(
    gas_df: DataFrame,
    power_df: DataFrame,
    heat_rate: Decimal = HEAT_RATE,
    power_legs: Sequence[str] = MODEL_POWER_LEGS,
    supply_legs: Sequence[str] = MODEL_SUPPLY_LEGS,
) -> DataFrame:
    """Compute a gas plant's forward margin for each power block and gas supply point."""
    return (
        gas_df.join(hint_shuffle_join(power_df), list(CURVE_KEY))
        .select("*", _explode_legs(power_legs, "power_leg", "power_price"))
        .select("*", _explode_legs(supply_legs, "gas_leg", "basis"))
        .withColumn("gas_price", (col("henry_hub") + col("basis")).cast(TOTAL_DECIMAL))
        .filter("power_price IS NOT NULL AND gas_price IS NOT NULL")
        .select(*CURVE_KEY, "power_leg", "gas_leg", "power_price", "gas_price")
        .withColumn(
            "spark_spread", difference("power_price", col("gas_price") * heat_rate)
        )
        .withColumn("implied_heat_rate", divide_if_positive("power_price", "gas_price"))
    )


def compute_around_the_clock_prices(power_df: DataFrame) -> DataFrame:
    """Blend each hub's peak and off-peak curves into one all-hours price per delivery month."""
    hub_structs = ", ".join(
        f"struct('{name}' AS power_hub, {hub.on_peak} AS on_peak, {hub.off_peak} AS off_peak)"
        for name, hub in POWER_HUBS.items()
    )
    return (
        power_df.withColumn("peak_hours", calendar.peak_hours_in_month("strip"))
        .withColumn(
            "off_peak_hours", calendar.hours_in_month("strip") - col("peak_hours")
        )
        .selectExpr(
            *CURVE_KEY, "peak_hours", "off_peak_hours", f"inline(array({hub_structs}))"
        )
        .filter("on_peak IS NOT NULL OR off_peak IS NOT NULL")
        .withColumn("peak_share", expr("peak_hours / (peak_hours + off_peak_hours)"))
        .select(
            *CURVE_KEY,
            "power_hub",
            "peak_hours",
            "off_peak_hours",
            all_hours_price("on_peak", "off_peak", "peak_share").alias(
                "all_hours_price"
            ),
        )
    )


def compute_calendar_strips(curves_df: DataFrame) -> DataFrame:
    """Average monthly contract prices by calendar year, weighted by the days in each month."""
    months_priced = bit_count(bit_or(expr("shiftleft(1, month(strip))")))
    enriched_df = repartition_for_unpivot(curves_df, *DESK_DATE).withColumns(
        {"delivery_year": year("strip"), "days": calendar.days_in_month("strip")}
    )
    return (
        get_leg_prices(enriched_df)
        .groupBy("desk_id", "leg", "trade_date", "delivery_year")
        .agg(
            count("*").alias("priced_strips"),
            (months_priced == 12).alias("complete"),
            weighted_mean("price", "days").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def compute_daily_changes(curves_df: DataFrame) -> DataFrame:
    """Compute each contract's price change since its previous settlement."""
    prices_df = get_leg_prices(repartition_for_unpivot(curves_df, "desk_id", "strip"))
    return (
        with_previous_price(prices_df.select(*CONTRACT, "trade_date", "price"))
        .withColumn("price_change", difference("price", "previous_price"))
        .withColumn(
            "relative_change", safe_divide("price_change", F.abs("previous_price"))
        )
    )


def interpolate_gaps(curves_df: DataFrame) -> DataFrame:
    """Linearly interpolate a price for each missing delivery month within a curve."""
    partition_cols = ("desk_id", "leg", "trade_date")
    strip_window = Window.partitionBy(*partition_cols).orderBy("strip")
    left = col("left_strip")
    right = col("right_strip")
    weight = datediff("strip", left) / datediff(right, left)
    return (
        get_leg_prices(repartition_for_unpivot(curves_df, *DESK_DATE))
        .select(
            *partition_cols,
            "price",
            col("strip").alias("left_strip"),
            lead("strip").over(strip_window).alias("right_strip"),
            lead("price").over(strip_window).alias("right_price"),
        )
        .withColumn(
            "missing", calendar.calendar_months_between(left, date_sub(right, 1))
        )
        .filter("missing > 0")
        .withColumn("step", explode(sequence(lit(1), "missing")))
        .withColumn("strip", add_months(calendar.month_start(left), "step"))
        .withColumn(
            "filled_price", col("price") + difference("right_price", "price") * weight
        )
        .select(*partition_cols, "strip", left, right, "filled_price")
    )


def front_month_series(gas_df: DataFrame) -> DataFrame:
    """Build a continuous, back-adjusted front-month Henry Hub series for each desk.

    At each roll, all earlier prices are shifted by the spread between the two contracts on the
    previous trade date, so the series reflects only market moves.
    """
    date_window = Window.partitionBy("desk_id").orderBy("trade_date")
    # Sort descending to get an expanding frame; a shrinking frame would be recomputed for every row.
    later_rows_window = (
        Window.partitionBy("desk_id")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    front_month_df = get_front_contracts(gas_df).select(
        *CURVE_KEY,
        col("henry_hub").alias("price"),
        coalesce(col("strip") != lag("strip").over(date_window), lit(False)).alias(
            "rolled"
        ),
        lag("trade_date").over(date_window).alias("previous_date"),
        lag("henry_hub").over(date_window).alias("old_contract"),
    )
    previous_prices_df = gas_df.selectExpr(
        "desk_id", "strip", "trade_date AS previous_date", "henry_hub"
    )
    roll_gap = when(col("rolled"), difference("henry_hub", "old_contract"))
    return (
        front_month_df.join(
            hint_shuffle_join(previous_prices_df),
            ["desk_id", "strip", "previous_date"],
            "left",
        )
        .select(
            *CURVE_KEY, "price", "rolled", coalesce(roll_gap, lit(0)).alias("roll_gap")
        )
        .withColumn(
            "adjusted_price",
            (col("price") + total("roll_gap", later_rows_window)).cast(TOTAL_DECIMAL),
        )
    )


def _explode_legs(legs: Iterable[str], name_col: str, value_col: str) -> Column:
    leg_structs = (
        struct(lit(leg).alias(name_col), col(leg).alias(value_col)) for leg in legs
    )
    return inline(array(*leg_structs))
