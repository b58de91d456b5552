"""Clean the revenue and generation intervals from plant workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, to_date

from wattledger.config import TOTAL_LABEL
from wattledger.functions.parsing import parse_local_time
from wattledger.operators.effort import with_columns_evaluated_once
from wattledger.operators.latest import get_latest_rows_with_ties

PLANT_DAY = ("plant_id", "report_date")

# Sort key that orders files from oldest to latest.
FILE_ORDER = ("modified_at", "source_file")


def union_sheets(revenue_rows: DataFrame, generation_rows: DataFrame) -> DataFrame:
    """Union both sheets, with the source in ``sheet`` and the numeric value in ``cell_value``."""
    revenue = revenue_rows.withColumnRenamed("amount", "cell_value")
    generation = generation_rows.withColumnRenamed("metered_output", "cell_value")
    return revenue.withColumn("sheet", lit("revenue")).unionByName(
        generation.withColumn("sheet", lit("generation"))
    )


def is_total_row() -> Column:
    """Match the optional grand total in a sheet's first row. The label is invalid in other rows."""
    return (col("row_index") == 0) & col("interval_text").eqNullSafe(TOTAL_LABEL)


def drop_total_row(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.filter(~is_total_row())


def with_interval_start(sheet_rows: DataFrame) -> DataFrame:
    """Add the local ``interval_start`` and its ``report_date``; midnight belongs to the new day."""
    parsed = with_columns_evaluated_once(
        sheet_rows, interval_start=parse_local_time(col("interval_text"))
    )
    return parsed.withColumn("report_date", to_date("interval_start"))


def filter_valid_intervals(sheet_rows: DataFrame) -> DataFrame:
    """Keep the sheet rows that have a parseable timestamp."""
    return with_interval_start(sheet_rows).filter(col("interval_start").isNotNull())


def get_latest_intervals(sheet_rows: DataFrame) -> DataFrame:
    """Return the intervals from the latest file covering each plant and day.

    Files restate whole days. The result is partitioned by plant and day, so downstream operations
    within a day need no shuffle.
    """
    return get_latest_rows_with_ties(
        filter_valid_intervals(sheet_rows), PLANT_DAY, FILE_ORDER
    )


def compute_hourly_totals(intervals: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` per plant, day and local clock hour, omitting hours with only nulls."""
    return (
        intervals.filter(col(value_col).isNotNull())
        .groupBy(*PLANT_DAY, hour("interval_start").alias("clock_hour"))
        .agg(F.sum(value_col).alias(value_col))
    )


def with_daily_peak(generation: DataFrame) -> DataFrame:
    """Add the plant's daily peak output and an ``is_peak`` flag to each current interval."""
    day_peak = F.max("metered_output").over(Window.partitionBy(*PLANT_DAY))
    return generation.withColumn("day_peak", day_peak).select(
        "source_file",
        "row_index",
        *PLANT_DAY,
        "interval_start",
        "metered_output",
        "day_peak",
        coalesce(col("metered_output") == col("day_peak"), lit(False)).alias("is_peak"),
    )
