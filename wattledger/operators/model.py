"""Build the inputs to a desk's financial model by mapping prices to cells for each trade date.

The ``curves`` argument is always the output of ``union_markets``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    last_day,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    when,
)

from wattledger.config import GAS, MODEL_COLUMNS, MODEL_HEADER_ROWS
from wattledger.functions.calendar import month_start, next_month_start
from wattledger.functions.parsing import snapshot_label
from wattledger.operators.curves import DESK_DATE, assign_forward_slots, unpivot_legs
from wattledger.schemas import MODEL_SNAPSHOTS_SCHEMA

MODEL_CELL = ("desk_id", "curve", "slot")


def with_expiry(df: DataFrame, curves: DataFrame) -> DataFrame:
    """Add the Henry Hub ``expiry`` that applies to each row's desk and trade date.

    ``expiry`` is the desk's latest stored expiration in the ``trade_month``, and ``candidates``
    counts the distinct expirations. ``rolled`` is true strictly after expiry, and null without one.
    """
    expiration = col("henry_hub_expiration")
    expiries = (
        curves.filter(expiration.isNotNull())
        .groupBy("desk_id", month_start(expiration).alias("trade_month"))
        .agg(
            count_distinct(expiration).alias("candidates"),
            F.max(expiration).alias("expiry"),
        )
    )
    return (
        df.withColumn("trade_month", month_start("trade_date"))
        .join(expiries, ["desk_id", "trade_month"], "left")
        .withColumn("rolled", col("trade_date") > col("expiry"))
    )


def build_expiry_lookup(
    curves: DataFrame, trade_date: dt.date | None = None
) -> DataFrame:
    """Return each desk's expiry and first forward strip for ``trade_date``, or all stored dates."""
    dates = _filter_trade_date(curves, trade_date).select(*DESK_DATE).distinct()
    return with_expiry(dates, _filter_expiry_month(curves, trade_date)).select(
        *DESK_DATE,
        coalesce("candidates", lit(0)).alias("candidates"),
        "expiry",
        "rolled",
        next_month_start("trade_date").alias("first_strip"),
    )


def find_rejected_dates(expiries: DataFrame) -> DataFrame:
    """Return the desk dates from ``build_expiry_lookup`` with an unknown roll, with a ``reason``."""
    missing_expiry = expiries.filter("expiry IS NULL")
    reason = lit("no Henry Hub expiry in the month of the trade date")
    return missing_expiry.select(*DESK_DATE, reason.alias("reason"))


def model_inputs(
    curves: DataFrame,
    model_columns: Mapping[str, str] = MODEL_COLUMNS,
    trade_date: dt.date | None = None,
    expiries: DataFrame | None = None,
) -> DataFrame:
    """Build each desk's model input cells for ``trade_date``, or for all stored dates.

    The n-th forward strip maps to the n-th row of its curve's column, even if its price is null.
    After expiry, the first Henry Hub cell is omitted without shifting the others. Dates with no
    expiry produce no rows. Pass the output of ``build_expiry_lookup`` as ``expiries`` to reuse it.
    """
    selected_curves = _filter_trade_date(curves, trade_date)
    if expiries is None:
        curves_with_expiry = with_expiry(
            selected_curves, _filter_expiry_month(curves, trade_date)
        )
        slots = assign_forward_slots(
            curves_with_expiry.filter("expiry IS NOT NULL"), "trade_month"
        )
    else:
        slots = assign_forward_slots(
            selected_curves.join(expiries.filter("expiry IS NOT NULL"), list(DESK_DATE))
        )
    has_expired = col("rolled") & (col("leg") == GAS.expiring_leg) & (col("slot") == 1)
    column_letters = [
        when(col("leg") == leg, letter) for leg, letter in model_columns.items()
    ]
    sheet_row = (col("slot") + MODEL_HEADER_ROWS).cast("string")
    cell_address = concat(coalesce(*column_letters, lit(None)), sheet_row)
    return (
        unpivot_legs(slots, model_columns)
        .filter(~has_expired)
        .withColumns({"curve": col("leg"), "cell": cell_address})
        .select(*DESK_DATE, "curve", "slot", "strip", "price", "cell")
    )


def pivot_price_columns(curve_names: Iterable[str]) -> list[Column]:
    """Return aggregate expressions that pivot a slot's prices to one column per curve."""
    return [
        F.max(when(col("curve") == name, col("price"))).alias(name)
        for name in curve_names
    ]


def pivot_to_sheet(
    cells: DataFrame, curve_names: Iterable[str] = MODEL_COLUMNS
) -> DataFrame:
    """Pivot one set of cells per desk to the model layout: rows by ``sheet_row``, columns by curve.

    ``trade_date`` is the latest date on which any cell in the row was written.
    """
    return cells.groupBy(
        "desk_id", (col("slot") + MODEL_HEADER_ROWS).alias("sheet_row")
    ).agg(F.max("trade_date").alias("trade_date"), *pivot_price_columns(curve_names))


def get_latest_cells(inputs: DataFrame) -> DataFrame:
    """Return each cell's latest value by trade date from the output of ``model_inputs``."""
    return inputs.groupBy(*MODEL_CELL, "cell").agg(
        F.max("trade_date").alias("trade_date"),
        max_by("strip", "trade_date").alias("strip"),
        max_by("price", "trade_date").alias("price"),
    )


def build_snapshot_history(inputs: DataFrame) -> DataFrame:
    """Snapshot all cells as of each date from ``model_inputs``, forward-filling the gaps.

    Each desk's dates are numbered, and each write is exploded over the steps before that cell's
    next write. This generates exactly the output rows and avoids cross joining dates with cells.
    """
    date_window = Window.partitionBy("desk_id").orderBy("trade_date")
    dates = (
        inputs.select(*DESK_DATE)
        .distinct()
        .withColumn("step", row_number().over(date_window))
        .withColumn("last_step", F.max("step").over(Window.partitionBy("desk_id")))
    )
    next_write_step = lead("step").over(Window.partitionBy(*MODEL_CELL).orderBy("step"))
    return (
        inputs.join(dates, list(DESK_DATE))
        .withColumn("stands_until", coalesce(next_write_step - 1, "last_step"))
        .withColumn("step", explode(sequence("step", "stands_until")))
        .join(
            dates.withColumnRenamed("trade_date", "snapshot_date"), ["desk_id", "step"]
        )
        .withColumn("label", snapshot_label("snapshot_date"))
        .select(MODEL_SNAPSHOTS_SCHEMA.names)
    )


def _filter_trade_date(curves: DataFrame, trade_date: dt.date | None) -> DataFrame:
    return (
        curves if trade_date is None else curves.filter(col("trade_date") == trade_date)
    )


def _filter_expiry_month(curves: DataFrame, trade_date: dt.date | None) -> DataFrame:
    """Limit the scan to contracts that expire in the month of ``trade_date``, if one is given."""
    if trade_date is None:
        return curves
    day = lit(trade_date)
    return curves.filter(
        col("henry_hub_expiration").between(month_start(day), last_day(day))
    )
