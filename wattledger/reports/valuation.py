"""Valuation reports that combine plant output and hourly prices with the forward curves."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    datediff,
    dayofmonth,
    desc,
    explode,
    hour,
    lag,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    when,
)

from wattledger.config import HOUSTON_CURVES, HOUSTON_LOCATION, PowerHub
from wattledger.functions import calendar
from wattledger.functions.measures import (
    all_hours_price,
    mean,
    safe_divide,
    divide_if_positive,
)
from wattledger.operators.asof import asof_join
from wattledger.operators.curves import (
    CURVE_KEY,
    DESK_DATE,
    get_front_contracts,
    is_forward,
)
from wattledger.operators.effort import repartition_for_fan_out
from wattledger.operators.fleet import salted_join_plants
from wattledger.operators.intervals import PLANT_DAY
from wattledger.operators.latest import filter_latest_date
from wattledger.operators.prices import filter_location, filter_priced_hours

TAIL_PROBABILITY = Decimal("0.05")

# The hour bucket (column ``kind``) is the hour of day, plus this offset for peak hours.
_PEAK_BUCKET_OFFSET = 24


def report_with_gas_price(
    report: DataFrame, plants: DataFrame, gas: DataFrame
) -> DataFrame:
    """Join each plant day to its desk's latest front-month gas settlement as of that day."""
    plant_days = report.join(plants.select("plant_id", "desk_id"), "plant_id", "left")
    return asof_join(
        plant_days, get_front_contracts(gas), ["desk_id"], "report_date", "trade_date"
    ).select(
        *PLANT_DAY,
        "trade_date",
        "strip",
        "henry_hub",
        datediff("report_date", "trade_date").cast("long").alias("age_days"),
        divide_if_positive("lmp_realized", "henry_hub").alias("implied_heat_rate"),
    )


def forecast_revenue(
    report: DataFrame,
    plants: DataFrame,
    power: DataFrame,
    location: str = HOUSTON_LOCATION,
    hub: PowerHub = HOUSTON_CURVES,
) -> DataFrame:
    """Forecast revenue per plant on a traded hub from average output and the desk's latest curve."""
    return _build_positions(report, plants, power, location, hub).drop("desk_id")


def compute_revenue_at_risk(
    report: DataFrame,
    plants: DataFrame,
    power: DataFrame,
    tail_probability: Decimal = TAIL_PROBABILITY,
    location: str = HOUSTON_LOCATION,
    hub: PowerHub = HOUSTON_CURVES,
) -> DataFrame:
    """Compute historical VaR and expected shortfall for each desk's ``forecast_revenue``.

    Each pair of consecutive trade dates is one scenario. A strip with no price on one of the two
    dates is treated as unchanged. The tail is the worst ``tail_probability`` fraction of scenarios,
    rounded up. ``value_at_risk`` is its smallest loss and ``expected_shortfall`` is its mean loss.
    """
    positions = _build_positions(report, plants, power, location, hub)
    exposures = positions.groupBy("desk_id", "strip").agg(
        F.sum("expected_mw").alias("exposure")
    )
    desk_totals = positions.groupBy("desk_id").agg(
        count_distinct("plant_id").alias("plant_count"),
        F.sum("expected_revenue").alias("expected_revenue"),
    )
    desk_window = Window.partitionBy("desk_id")
    tail_metrics = (
        _compute_scenario_losses(exposures, power, hub)
        .withColumn("scenarios", count("*").over(desk_window))
        .withColumn("place", row_number().over(desk_window.orderBy(desc("loss"))))
        .filter(col("place") <= ceil(col("scenarios") * tail_probability))
        .groupBy("desk_id", "scenarios")
        .agg(
            F.min("loss").alias("value_at_risk"),
            avg("loss").alias("expected_shortfall"),
        )
    )
    return desk_totals.join(tail_metrics, "desk_id").select(
        "desk_id",
        "plant_count",
        "scenarios",
        "expected_revenue",
        *tail_metrics.columns[2:],
    )


def _compute_scenario_losses(
    exposures: DataFrame, power: DataFrame, hub: PowerHub
) -> DataFrame:
    date_window = Window.partitionBy("desk_id").orderBy("trade_date")
    scenarios = (
        power.select(*DESK_DATE)
        .distinct()
        .withColumn("previous_date", lag("trade_date").over(date_window))
        .filter("previous_date IS NOT NULL")
    )
    contract_window = Window.partitionBy("desk_id", "strip").orderBy("trade_date")
    price_drops = {
        leg: lag(leg).over(contract_window) - col(leg)
        for leg in (hub.on_peak, hub.off_peak)
    }
    all_hours_drop = all_hours_price(
        *price_drops, calendar.peak_share_of_month("strip")
    )
    losses = (
        power.join(exposures, ["desk_id", "strip"])
        .withColumns(
            {"previous_date": lag("trade_date").over(contract_window), **price_drops}
        )
        .groupBy(scenarios.columns)
        .agg(F.sum(col("exposure") * all_hours_drop).alias("loss"))
    )
    return scenarios.join(losses, scenarios.columns, "left").fillna({"loss": 0.0})


def _build_positions(
    report: DataFrame, plants: DataFrame, power: DataFrame, location: str, hub: PowerHub
) -> DataFrame:
    daily_averages = (
        report.groupBy("plant_id")
        .agg(
            mean("gen_mw").alias("daily_mw"),
            coalesce(avg("basis"), lit(0)).alias("basis"),
        )
        .filter("daily_mw IS NOT NULL")
    )
    hub_price = all_hours_price(
        "on_peak", "off_peak", calendar.peak_share_of_month("strip")
    )
    monthly_prices = _get_latest_curves(power, hub).withColumns(
        {"hub_price": hub_price, "days": calendar.days_in_month("strip")}
    )
    hub_plants = plants.filter(col("hub_code") == location).join(
        daily_averages, "plant_id"
    )
    return (
        salted_join_plants(monthly_prices, hub_plants, ["desk_id"])
        .select(
            "desk_id",
            "plant_id",
            "strip",
            "trade_date",
            (col("daily_mw") * col("days")).alias("expected_mw"),
            (col("hub_price") + col("basis")).alias("expected_price"),
        )
        .withColumn("expected_revenue", col("expected_mw") * col("expected_price"))
    )


def forward_vs_realized(
    power: DataFrame,
    prices: DataFrame,
    location: str = HOUSTON_LOCATION,
    hub: PowerHub = HOUSTON_CURVES,
) -> DataFrame:
    """Compare the last forward price before each delivery month to its mean realized price."""
    leg = when(calendar.is_peak("local_time"), hub.on_peak).otherwise(hub.off_peak)
    realized = (
        filter_priced_hours(filter_location(prices, location))
        .groupBy(leg.alias("leg"), calendar.month_start("local_time").alias("month"))
        .agg(count("*").alias("realized_hours"), mean("rt_lmp").alias("realized_price"))
    )
    forwards = (
        power.filter("trade_date < strip")
        .unpivot(list(CURVE_KEY), [hub.on_peak, hub.off_peak], "leg", "price")
        .filter("price IS NOT NULL")
        .groupBy("desk_id", "leg", "strip")
        .agg(
            F.max("trade_date").alias("trade_date"),
            max_by("price", "trade_date").alias("forward_price"),
        )
    )
    return (
        forwards.withColumn("month", calendar.month_start("strip"))
        .join(realized, ["leg", "month"])
        .select(*forwards.columns, "realized_hours", "realized_price")
        .withColumn("premium", col("forward_price") - col("realized_price"))
    )


def hourly_forward_curve(
    power: DataFrame,
    prices: DataFrame,
    location: str = HOUSTON_LOCATION,
    hub: PowerHub = HOUSTON_CURVES,
) -> DataFrame:
    """Expand each desk's latest monthly curves to hourly prices using the historical daily shape.

    Hourly prices in each block still average to its forward price. Each month's shape is computed
    once for all desks, and is exploded only after the last shuffle to keep shuffle data small.
    """
    monthly_prices = _get_latest_curves(power, hub).filter(dayofmonth("strip") == 1)
    shapes = _build_monthly_shapes(
        monthly_prices.select("strip").distinct(), filter_location(prices, location)
    )
    is_peak = col("kind") >= _PEAK_BUCKET_OFFSET
    forward_price = when(is_peak, col("on_peak")).otherwise(col("off_peak"))
    epoch_seconds = col("first_second") + col("elapsed") * calendar.SECONDS_PER_HOUR
    prices_with_shapes = monthly_prices.join(shapes, "strip").withColumns(
        {block: col(block).cast("double") for block in ("on_peak", "off_peak")}
    )
    return (
        repartition_for_fan_out(prices_with_shapes, "desk_id", "strip")
        .select("*", posexplode("kinds").alias("elapsed", "kind"))
        .select(
            "desk_id",
            timestamp_seconds(epoch_seconds).alias("ts_utc"),
            "trade_date",
            "strip",
            is_peak.alias("is_peak"),
            (forward_price + col("premiums")[col("kind")]).alias("price"),
        )
    )


def _build_monthly_shapes(strips: DataFrame, price_history: DataFrame) -> DataFrame:
    """Build each strip's ordered hour buckets (``kinds``) and ``premiums`` over the block mean."""
    is_peak = col("kind") >= _PEAK_BUCKET_OFFSET
    bucket_totals = (
        filter_priced_hours(price_history)
        .groupBy(_get_hour_bucket(col("local_time")).alias("kind"))
        .agg(F.sum("rt_lmp").alias("lmp"), count("*").alias("hours"))
    )
    hour_means = bucket_totals.select(
        "kind", safe_divide("lmp", "hours").alias("hour_mean")
    )
    block_means = bucket_totals.groupBy(is_peak.alias("is_peak")).agg(
        safe_divide(F.sum("lmp"), F.sum("hours")).alias("block_mean")
    )
    hour_starts = sequence(
        calendar.local_midnight_epoch_seconds(col("strip")),
        calendar.local_midnight_epoch_seconds(calendar.next_month_start("strip")) - 1,
        lit(calendar.SECONDS_PER_HOUR).cast("long"),
    )
    shape = coalesce("hour_mean", "block_mean", lit(0.0))
    return (
        strips.withColumn("second", explode(hour_starts))
        .withColumn(
            "kind",
            _get_hour_bucket(calendar.to_local_time(timestamp_seconds("second"))),
        )
        .withColumn("is_peak", is_peak)
        .join(hour_means, "kind", "left")
        .join(block_means, "is_peak", "left")
        .withColumn(
            "premium", shape - avg(shape).over(Window.partitionBy("strip", "is_peak"))
        )
        .groupBy("strip")
        .agg(
            F.min("second").alias("first_second"),
            sort_array(collect_list(struct("second", "kind")))["kind"].alias("kinds"),
            map_from_entries(collect_set(struct("kind", "premium"))).alias("premiums"),
        )
    )


def _get_hour_bucket(local_time: Column) -> Column:
    block_offset = when(calendar.is_peak(local_time), _PEAK_BUCKET_OFFSET).otherwise(0)
    return (block_offset + hour(local_time)).cast("byte")


def _get_latest_curves(power: DataFrame, hub: PowerHub) -> DataFrame:
    """Return forward strips with both peak and off-peak prices on each desk's latest trade date."""
    return (
        filter_latest_date(power, ["desk_id"], "trade_date")
        .selectExpr(
            *CURVE_KEY, f"{hub.on_peak} AS on_peak", f"{hub.off_peak} AS off_peak"
        )
        .filter(is_forward() & col("on_peak").isNotNull() & col("off_peak").isNotNull())
    )
