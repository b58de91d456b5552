"""Data quality checks for plant revenue and generation sheets and the report built from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    map_from_entries,
    minute,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    timestamp_add,
    transform_values,
    trunc,
    when,
)

from wattledger.config import TOTAL_LABEL
from wattledger.functions.calendar import is_valid_local_time, hours_in_day
from wattledger.functions.measures import difference, total
from wattledger.operators import intervals
from wattledger.operators.effort import hint_shuffle_join
from wattledger.operators.fleet import with_plant
from wattledger.operators.intervals import FILE_ORDER, PLANT_DAY
from wattledger.operators.prices import average_by_clock_hour
from wattledger.operators.runs import find_runs

_ONE_DAY = dt.timedelta(days=1)
_SECONDS_PER_DAY = 86400


def find_invalid_rows(sheets_df: DataFrame) -> DataFrame:
    """Find invalid rows in the ``union_sheets`` output, flagging those that reject a workbook."""
    interval_text = col("interval_text")
    reason = (
        when(interval_text.isNull(), "blank_time")
        .when(interval_text == TOTAL_LABEL, "misplaced_total")
        .when(col("interval_start").isNull(), "bad_time")
        .when(col("cell_value").isNull(), "missing_value")
    )
    return (
        intervals.with_interval_start(intervals.drop_total_row(sheets_df))
        .select(
            "sheet",
            "source_file",
            "row_index",
            "plant_id",
            interval_text,
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
        .withColumn("rejects_file", col("reason").isin("misplaced_total", "bad_time"))
    )


def reconcile_totals(
    sheets_df: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Reconcile each sheet's stated grand total against the exact sum of its intervals."""
    is_interval = col("interval_start").isNotNull()
    value = col("cell_value")
    status = (
        when(col("stated_total").isNull(), "no_total")
        .when(F.abs("difference") <= tolerance, "match")
        .otherwise("mismatch")
    )
    return (
        intervals.with_interval_start(sheets_df)
        .groupBy("sheet", "source_file", "plant_id")
        .agg(
            F.max(when(intervals.is_total_row(), value)).alias("stated_total"),
            count_if(is_interval).alias("intervals"),
            total(when(is_interval, value)).alias("interval_total"),
        )
        .withColumn("difference", difference("stated_total", "interval_total"))
        .withColumn("verdict", status)
    )


def meter_gaps(generation_df: DataFrame, plants_df: DataFrame) -> DataFrame:
    """Find runs of missing meter readings within each plant-day that has interval data.

    Each day is aggregated to a set of reading times, whose size is bounded by the length of a day.
    Only the missing times are exploded into rows.
    """

    def to_timestamp(second: Column) -> Column:
        return timestamp_add("SECOND", second, col("report_date").cast("timestamp_ntz"))

    start = col("interval_start")
    second_of_day = (F.hour(start) * 60 + minute(start)) * 60 + F.second(start)
    metered_times = collect_set(when(col("metered_output").isNotNull(), second_of_day))
    time_grid = sequence(
        lit(0), lit(_SECONDS_PER_DAY - 1), col("interval_minutes") * 60
    )
    valid_times = F.filter(
        time_grid, lambda second: is_valid_local_time(to_timestamp(second))
    )
    expected_times = when(hours_in_day(col("report_date")) < 24, valid_times).otherwise(
        time_grid
    )
    # Gaps and islands: all missing times in a run have the same number of preceding readings.
    readings_before = array_position("expected", col("second")) - col("missing_before")
    return (
        generation_df.groupBy(*PLANT_DAY)
        .agg(metered_times.alias("metered"))
        .transform(with_plant, plants_df, "interval_minutes")
        .withColumn("expected", expected_times)
        .select(
            *PLANT_DAY,
            "expected",
            posexplode(array_except("expected", "metered")).alias(
                "missing_before", "second"
            ),
        )
        .groupBy(*PLANT_DAY, readings_before.alias("run"))
        .agg(
            to_timestamp(F.min("second")).alias("gap_start"),
            to_timestamp(F.max("second")).alias("gap_end"),
            count("*").alias("missing_intervals"),
        )
        .drop("report_date", "run")
    )


def revenue_restatements(revenue_df: DataFrame) -> DataFrame:
    """Find files that changed the daily revenue reported by an earlier file."""
    file_window = Window.partitionBy(*PLANT_DAY).orderBy(*FILE_ORDER)
    return (
        intervals.filter_valid_intervals(revenue_df)
        .groupBy(*PLANT_DAY, *FILE_ORDER)
        .agg(total("amount").alias("gen_revenue"))
        .select(
            *PLANT_DAY,
            row_number().over(file_window).cast("long").alias("version_number"),
            "source_file",
            "modified_at",
            "gen_revenue",
            lag("source_file").over(file_window).alias("previous_file"),
            lag("gen_revenue").over(file_window).alias("previous_revenue"),
        )
        .withColumn("revenue_change", difference("gen_revenue", "previous_revenue"))
        .filter("revenue_change <> 0")
    )


def missing_report_days(report_df: DataFrame) -> DataFrame:
    """Find runs of missing calendar days between each plant's first and last report."""
    days_df = report_df.withColumn("quarter", trunc("report_date", "quarter"))
    runs_df = find_runs(
        days_df, ["plant_id"], "report_date", max_gap=_ONE_DAY, block="quarter"
    )
    next_run_start = lead("run_start").over(
        Window.partitionBy("plant_id").orderBy("run_start")
    )
    return runs_df.select(
        "plant_id",
        date_add("run_end", 1).alias("first_missing"),
        date_sub(next_run_start, 1).alias("last_missing"),
        (datediff(next_run_start, "run_end") - 1).cast("long").alias("missing_days"),
    ).filter("missing_days IS NOT NULL")


def shadow_settlement(
    revenue_df: DataFrame,
    generation_df: DataFrame,
    prices_df: DataFrame,
    plants_df: DataFrame,
    abs_tolerance: float = 1.0,
    rel_tolerance: float = 0.02,
) -> DataFrame:
    """Compare each day's paid revenue with its metered output valued at the hourly node price.

    Only hours with revenue, output and a price are compared. A day is ``disputed`` when the
    difference exceeds the sum of the absolute and relative tolerances. The joins run at daily
    grain to avoid shuffling the same keys once per hour.
    """
    node_day_key = ["node_code", "report_date"]
    amounts_df = _collect_hours_by_day(
        intervals.compute_hourly_totals(revenue_df, "amount"), PLANT_DAY, "amount"
    )
    metered_df = intervals.compute_hourly_totals(generation_df, "metered_output")
    node_prices_df = _collect_hours_by_day(
        average_by_clock_hour(prices_df, "node", whole_days=True),
        node_day_key,
        "node_lmp",
    )
    expected_by_hour = transform_values(
        "metered_output", lambda hour, mw: mw * col("node_lmp")[hour]
    )
    paid = col("paid_revenue")
    expected = col("expected_revenue")
    return (
        _collect_hours_by_day(metered_df, PLANT_DAY, "metered_output")
        .transform(with_plant, hint_shuffle_join(plants_df), "node_code")
        .join(hint_shuffle_join(node_prices_df), node_day_key)
        .select(*PLANT_DAY, expected_by_hour.alias("worth"))
        # Rebalance the amounts so the join does not run in the tasks holding all their intervals.
        .join(
            hint_shuffle_join(amounts_df.hint("rebalance", *PLANT_DAY)), list(PLANT_DAY)
        )
        .select(*PLANT_DAY, "amount", explode("worth").alias("clock_hour", "worth"))
        .withColumn("amount", col("amount")[col("clock_hour")])
        .filter("amount IS NOT NULL AND worth IS NOT NULL")
        .groupBy(*PLANT_DAY)
        .agg(
            count("*").alias("hours_compared"),
            total("amount").alias("paid_revenue"),
            F.sum("worth").alias("expected_revenue"),
        )
        .withColumn(
            "disputed",
            F.abs(paid - expected) > abs_tolerance + rel_tolerance * F.abs(expected),
        )
    )


def _collect_hours_by_day(
    hourly_df: DataFrame, day_key: Sequence[str], value_col: str
) -> DataFrame:
    """Collect ``value_col`` per ``day_key`` into a map keyed by clock hour (at most 24 entries)."""
    entries = sort_array(collect_list(struct("clock_hour", value_col)))
    return hourly_df.groupBy(*day_key).agg(map_from_entries(entries).alias(value_col))
