"""Plant performance reports. ``report`` is the daily report, with one row per plant and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    desc,
    grouping,
    hour,
    lead,
    max_by,
    row_number,
    timestamp_diff,
    when,
)

from wattledger.config import TOTAL_LABEL
from wattledger.functions.calendar import month_start
from wattledger.functions.measures import (
    safe_divide,
    divide_if_positive,
    total,
    weighted_mean,
)
from wattledger.operators.effort import hint_shuffle_join
from wattledger.operators.fleet import with_plant
from wattledger.operators.intervals import PLANT_DAY, compute_hourly_totals
from wattledger.operators.prices import NODE_AND_HUB, average_by_clock_hour
from wattledger.operators.quantiles import approximate_percentiles
from wattledger.operators.runs import find_runs
from wattledger.operators.trailing import with_trailing_measures
from wattledger.schemas import DAILY_REPORT_SCHEMA, DATE, LONG, TOTAL_DECIMAL, schema

# Maps each daily report measure to its aggregate column in ``compute_month_to_date``.
MTD_COLUMN_NAMES = {
    "gen_revenue": "mtd_revenue",
    "gen_mw": "mtd_mw",
    "gen_mw_max": "mtd_mw_max",
    "lmp_min": "mtd_lmp_min",
    "lmp_realized": "mtd_realized",
    "lmp_max": "mtd_lmp_max",
    "basis": "mtd_basis",
}

REPORT_LINES_SCHEMA = schema(
    schema(plant_id=LONG, report_month=DATE, line_number=LONG, report_date=DATE),
    schema(gen_revenue=TOTAL_DECIMAL, gen_mw=TOTAL_DECIMAL),
    DAILY_REPORT_SCHEMA[4:],
)


def compute_month_to_date(report: DataFrame) -> DataFrame:
    """Compute month-to-date metrics for each plant and report date, including that date."""
    mtd_window = Window.partitionBy("plant_id", "report_month").orderBy("report_date")
    revenue = total("gen_revenue", mtd_window)
    energy = total("gen_mw", mtd_window)
    return report.withColumn("report_month", month_start("report_date")).select(
        *PLANT_DAY,
        count("*").over(mtd_window).alias("days_reported"),
        revenue.alias("mtd_revenue"),
        energy.alias("mtd_mw"),
        safe_divide(revenue, energy).alias("mtd_realized"),
        F.max("gen_mw_max").over(mtd_window).alias("mtd_mw_max"),
        F.min("lmp_min").over(mtd_window).alias("mtd_lmp_min"),
        F.max("lmp_max").over(mtd_window).alias("mtd_lmp_max"),
        avg("basis").over(mtd_window).alias("mtd_basis"),
    )


def build_report_lines(report: DataFrame) -> DataFrame:
    """Number the daily rows per plant and month, then add a month-to-date row with a null date."""
    partition_keys = ["plant_id", "report_month"]
    date_window = Window.partitionBy(*partition_keys).orderBy("report_date")
    daily_rows = report.withColumn("report_month", month_start("report_date"))
    total_columns = {"line_number": col("days_reported") + 1, **MTD_COLUMN_NAMES}
    totals = (
        compute_month_to_date(report)
        .groupBy("plant_id", month_start("report_date").alias("report_month"))
        .agg(
            *(
                max_by(column, "report_date").alias(name)
                for name, column in total_columns.items()
            )
        )
    )
    lines = daily_rows.withColumn("line_number", row_number().over(date_window))
    return lines.unionByName(totals, allowMissingColumns=True).select(
        REPORT_LINES_SCHEMA.names
    )


def build_fleet_rollup(report: DataFrame, plants: DataFrame) -> DataFrame:
    """Aggregate monthly totals by hub and technology, with subtotals per hub and per month.

    Pre-aggregating to one row per plant and month avoids a distinct count of plants.
    """
    dimensions = ["hub_code", "technology"]
    measures = [
        total("gen_revenue").alias("gen_revenue"),
        total("gen_mw").alias("gen_mw"),
        safe_divide(total("gen_revenue"), total("gen_mw")).alias("lmp_realized"),
        F.min("lmp_min").alias("lmp_min"),
        F.max("lmp_max").alias("lmp_max"),
    ]
    grain = when(grouping("hub_code") == 1, "month").when(
        grouping("technology") == 1, "hub"
    )
    totals = (
        report.groupBy("plant_id", month_start("report_date").alias("report_month"))
        .agg(count("*").alias("plant_days"), *measures)
        .join(plants.select("plant_id", *dimensions), "plant_id", "left")
        .fillna("unknown", dimensions)
        .groupingSets(
            [["report_month", *dimensions[:depth]] for depth in (2, 1, 0)],
            "report_month",
            *dimensions,
        )
        .agg(
            grain.otherwise("technology").alias("grain"),
            count("*").alias("plant_count"),
            F.sum("plant_days").alias("plant_days"),
            *measures,
        )
        .fillna(TOTAL_LABEL, dimensions)
    )
    return totals.select("grain", *totals.drop("grain").columns)


def compute_trailing_performance(report: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute rolling revenue, realized price and capacity factor over 30 calendar days."""
    lookback_days = 29

    def build_measures(day_window: WindowSpec) -> dict[str, Column]:
        trailing_window = day_window.rangeBetween(-lookback_days, 0)
        return {
            "metered_days": count("gen_mw").over(trailing_window),
            "revenue_30d": total("gen_revenue", trailing_window),
            "mw_30d": total("gen_mw", trailing_window),
        }

    max_generation = col("capacity_mw").cast("double") * 24 * col("metered_days")
    with_capacity = report.join(
        plants.select("plant_id", "capacity_mw"), "plant_id", "left"
    )
    return with_trailing_measures(
        with_capacity, ["plant_id"], "report_date", lookback_days, build_measures
    ).select(
        *PLANT_DAY,
        "metered_days",
        "revenue_30d",
        "mw_30d",
        safe_divide("revenue_30d", "mw_30d").alias("realized_30d"),
        safe_divide("mw_30d", max_generation).alias("capacity_factor"),
    )


def top_revenue_days(report: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each plant's ``top_n`` days by revenue, with each day's share of the plant's total.

    Ranks and totals are computed separately so that both can reduce rows before the shuffle.
    """
    rank_window = Window.partitionBy("plant_id").orderBy(
        desc("gen_revenue"), "report_date"
    )
    revenue_totals = report.groupBy("plant_id").agg(
        total("gen_revenue").alias("earned")
    )
    return (
        report.filter("gen_revenue IS NOT NULL")
        .withColumn("day_rank", row_number().over(rank_window))
        .filter(col("day_rank") <= top_n)
        .join(hint_shuffle_join(revenue_totals), "plant_id")
        .select(
            "plant_id",
            col("day_rank").cast("long"),
            "report_date",
            "gen_revenue",
            "gen_mw",
            "lmp_max",
            divide_if_positive("gen_revenue", "earned").alias("revenue_share"),
        )
    )


def compute_capture_prices(
    generation: DataFrame, prices: DataFrame, plants: DataFrame
) -> DataFrame:
    """Compute the mean hub price and generation-weighted hub and node prices per plant and month.

    The difference between ``hub_mean`` and ``hub_capture`` is the effect of generation timing.
    The difference between ``hub_capture`` and ``node_capture`` is the effect of basis.
    """
    hour_keys = ["report_date", "clock_hour"]
    return (
        compute_hourly_totals(generation, "metered_output")
        .transform(with_plant, plants, *NODE_AND_HUB)
        .join(average_by_clock_hour(prices, "node"), ["node_code", *hour_keys])
        .join(average_by_clock_hour(prices, "hub"), ["hub_code", *hour_keys])
        .groupBy("plant_id", month_start("report_date").alias("report_month"))
        .agg(
            count("*").alias("priced_hours"),
            total("metered_output").alias("gen_mw"),
            avg("hub_lmp").alias("hub_mean"),
            weighted_mean("hub_lmp", "metered_output").alias("hub_capture"),
            weighted_mean("node_lmp", "metered_output").alias("node_capture"),
        )
    )


def outage_episodes(generation: DataFrame, min_hours: int = 16) -> DataFrame:
    """Find zero-output periods too long to be overnight downtime, and when generation resumed."""
    readings = (
        generation.filter("metered_output IS NOT NULL")
        .groupBy(*PLANT_DAY, "interval_start")
        .agg(bool_and(col("metered_output") == 0).alias("is_idle"))
    )
    runs = find_runs(
        readings, ["plant_id"], "interval_start", same=["is_idle"], block="report_date"
    )
    next_run_start = lead("run_start").over(
        Window.partitionBy("plant_id").orderBy("run_start")
    )
    return (
        runs.withColumn("resumed_at", next_run_start)
        .filter(
            col("is_idle")
            & (timestamp_diff("HOUR", "run_start", "run_end") >= min_hours)
        )
        .selectExpr(
            "plant_id",
            "run_start AS first_time",
            "run_end AS last_time",
            "run_length AS readings",
            "resumed_at",
        )
    )


def estimate_output_quantiles(generation: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 interval output per plant and hour of day."""
    return approximate_percentiles(
        generation.withColumn("clock_hour", hour("interval_start")),
        ["plant_id", "clock_hour"],
        "metered_output",
        {"p10": 10, "p50": 50, "p90": 90},
    ).withColumnRenamed("value_count", "readings")
