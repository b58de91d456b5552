"""Daily summaries of the financial model inputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lag,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    struct,
    transform,
    try_divide,
    when,
)

from wattledger.config import MODEL_COLUMNS
from wattledger.functions.calendar import calendar_months_between, peak_share_of_month
from wattledger.functions.measures import all_hours_price, mean, divide_if_positive
from wattledger.operators.curves import DESK_DATE, get_leg_prices
from wattledger.operators.effort import estimate_partitions
from wattledger.operators.model import build_snapshot_history
from wattledger.reports.curves import HEAT_RATE, MODEL_POWER_LEGS, MODEL_SUPPLY_LEGS
from wattledger.storage import Workspace

FIRST_YEAR_MONTHS = 12

_SNAPSHOT_KEY = ("desk_id", "snapshot_date")


def build_curve_digest(curves: DataFrame) -> DataFrame:
    """Summarize each model curve's front-month price, 12-month average and daily price change.

    The change compares the same delivery months on consecutive trade dates, so a month roll does
    not count as a price move. Each curve's prices for a date are collected into a small map, which
    the next date reads with a window lag.
    """
    is_first_year = calendar_months_between("trade_date", "strip").between(
        1, FIRST_YEAR_MONTHS
    )
    year_price = when(is_first_year, col("price"))
    year_strip = when(is_first_year, col("strip"))
    num_partitions = estimate_partitions(curves, len(MODEL_COLUMNS))
    forward_curves = curves.filter("strip > trade_date").repartition(
        num_partitions, *DESK_DATE
    )
    daily_prices = (
        get_leg_prices(forward_curves, MODEL_COLUMNS)
        .groupBy("desk_id", col("leg").alias("curve"), "trade_date")
        .agg(
            count(year_price).alias("priced_strips"),
            mean(year_price).alias("year_price"),
            F.min(year_strip).alias("front_strip"),
            min_by("price", year_strip).alias("front_price"),
            array_sort(collect_list(year_strip)).alias("used"),
            map_from_entries(collect_list(struct("strip", "price"))).alias("today"),
        )
        .filter("priced_strips > 0")
    )
    date_window = Window.partitionBy("desk_id", "curve").orderBy("trade_date")
    price_changes = transform(
        "used", lambda strip: col("today")[strip] - col("before")[strip]
    )
    total_change = aggregate("moves", lit(0.0), lambda acc, x: acc + x)
    return (
        daily_prices.withColumn("previous_date", lag("trade_date").over(date_window))
        .withColumn("before", lag("today").over(date_window))
        .withColumn("moves", array_compact(price_changes))
        .withColumn("mean_move", try_divide(total_change, array_size("moves")))
        .drop("used", "today", "before", "moves")
    )


def build_key_data_report(
    workspace: Workspace, inputs: DataFrame, heat_rate: Decimal = HEAT_RATE
) -> DataFrame:
    """Summarize the output of ``model_inputs`` as one row per desk and snapshot date.

    Reports the all-hours power price and the gas price at the cheaper supply point for the
    ``front_strip`` (the first forward month with both prices), the next twelve months and the full
    curve. The spark spread and implied heat rate cover all months with both prices. Prices are
    matched by delivery month, using each curve's most recently written cell.

    The counts are data quality metrics. A slot is misaligned if its cells have different delivery
    months, which a model that reads across a row would mix together.
    """
    cells = build_snapshot_history(
        workspace.materialize(inputs.drop("cell"))
    ).repartition(*_SNAPSHOT_KEY)
    summary = _count_cells(cells).join(
        _compute_price_metrics(cells, heat_rate), list(_SNAPSHOT_KEY), "left"
    )
    date_window = Window.partitionBy("desk_id").orderBy("trade_date")
    return (
        summary.fillna({"spread_months": 0})
        .withColumnRenamed("snapshot_date", "trade_date")
        .withColumn("previous_date", lag("trade_date").over(date_window))
        .withColumn(
            "spread_change", col("spark_spread") - lag("spark_spread").over(date_window)
        )
    )


def _count_cells(cells: DataFrame) -> DataFrame:
    slot_counts = cells.groupBy(*_SNAPSHOT_KEY, "slot").agg(
        count("*").alias("cells"),
        count_if(col("trade_date") < col("snapshot_date")).alias("stale_cells"),
        count_if(isnull("price")).alias("blank_cells"),
        (F.min("strip") < F.max("strip")).cast("int").alias("misaligned_slots"),
    )
    count_columns = slot_counts.drop(*_SNAPSHOT_KEY, "slot").columns
    return slot_counts.groupBy(*_SNAPSHOT_KEY).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _compute_price_metrics(cells: DataFrame, heat_rate: Decimal) -> DataFrame:
    months_ahead = calendar_months_between("snapshot_date", "strip")
    latest_prices = [
        max_by("price", when(col("curve") == name, col("trade_date"))).alias(name)
        for name in MODEL_COLUMNS
    ]
    monthly_prices = (
        cells.groupBy(*_SNAPSHOT_KEY, "strip")
        .agg(*latest_prices)
        .filter(months_ahead >= 1)
        .withColumn(
            "power", all_hours_price(*MODEL_POWER_LEGS, peak_share_of_month("strip"))
        )
        .withColumn(
            "gas", (col("henry_hub") + least(*MODEL_SUPPLY_LEGS)).cast("double")
        )
        .withColumn("spread", col("power") - col("gas") * heat_rate)
    )

    def when_has_spread(name: str) -> Column:
        return when(col("spread").isNotNull(), col(name))

    def when_in_first_year(name: str) -> Column:
        return when(months_ahead <= FIRST_YEAR_MONTHS, col(name))

    implied_heat_rate = divide_if_positive(
        avg(when_has_spread("power")), avg(when_has_spread("gas"))
    )
    return monthly_prices.groupBy(*_SNAPSHOT_KEY).agg(
        F.min(when_has_spread("strip")).alias("front_strip"),
        min_by("power", when_has_spread("strip")).alias("front_power_price"),
        min_by("gas", when_has_spread("strip")).alias("front_gas_price"),
        avg(when_in_first_year("power")).alias("year_power_price"),
        avg(when_in_first_year("gas")).alias("year_gas_price"),
        avg("power").alias("curve_power_price"),
        avg("gas").alias("curve_gas_price"),
        count("spread").alias("spread_months"),
        avg("spread").alias("spark_spread"),
        implied_heat_rate.alias("implied_heat_rate"),
    )
